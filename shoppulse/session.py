"""Session settings and the shared work folder.

Jobs that write intermediate tables or stream checkpoints put them under the folder
named by ``spark.checkpoint.dir`` -- on a cluster a shared file system every
executor can reach. It is read from the session and set only where it is unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "shoppulse", **conf) -> SparkSession:
    """A session with adaptive execution on and the UI off; ``conf`` adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared work folder.

    ``spark.checkpoint.dir`` when set; otherwise ``fallback`` or, failing that, a
    folder under the session's warehouse directory (shared storage on a cluster),
    which is then recorded as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        root = fallback or (os.path.join(warehouse, "_shoppulse_work") if warehouse else None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), "shoppulse", purpose, uuid.uuid4().hex)

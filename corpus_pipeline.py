"""From raw documents to token ids for training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it leaves, with the columns of
``docs``; the last one adds ``token_ids`` and ``decoded_text``. ``run`` stores every stage as
Parquet in the shared folder, so that a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import bpe, line_dedup, mixing, near_dedup, toxicity
from shoppulse.llm.jobs import word_tokenizer
from shoppulse.llm.storage import new_folder


#: Documents that Spark hands to Python at a time; its own default would hold 10,000 texts in memory several times over.
DOCUMENTS_AT_A_TIME = 1000


def _few_at_a_time(spark: SparkSession) -> None:
    """Holds for the session from now on, since a stage's plan runs only when its result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_AT_A_TIME)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that are likelier toxic than not, by a model trained on the folder's labels."""
    _few_at_a_time(spark)
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines that repeat an earlier one out of the texts, and documents of which no word is left."""
    _few_at_a_time(spark)
    done = line_dedup.without_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("document.text").rlike(r"[^\x20\x09-\x0D]")
    return done.where(~F.coalesce(emptied, F.lit(False))).select("document.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    _few_at_a_time(spark)
    return near_dedup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents until their sources have their target shares."""
    return mixing.repeated(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's token ids, and the text that they decode to."""
    _few_at_a_time(spark)
    return bpe.encode_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the stored result of the last."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = new_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

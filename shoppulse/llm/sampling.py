"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def some_rows(rows: DataFrame, most: int) -> DataFrame:
    """All rows, or about ``most`` seeded ones if there are more; no row moves for it."""
    count = rows.count()
    return rows if count <= most else rows.where(F.rand(0) < most / count)

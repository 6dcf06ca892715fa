"""Intermediate tables in the shared work folder, and joins that depend on their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables up to this size are sent to all tasks instead of moving the larger side.
SENT_BYTES = 16_000_000


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read from there, so that lost executors don't cost its work."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def sent_if_small(table: DataFrame, row_bytes: int) -> DataFrame:
    """``table`` marked for broadcast if its rows, counted here, fit SENT_BYTES; else as it is."""
    return F.broadcast(table) if table.count() * row_bytes <= SENT_BYTES else table

"""Small relational helpers: distributing values and one-pass totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def from_values(spark: SparkSession, values: Sequence | range, num_partitions: int | None = None) -> DataFrame:
    """A ``value`` column from a Python list, or from a range without materialising it
    (``spark.range`` generates the numbers inside the tasks)."""
    if isinstance(values, range):
        if values.step == 0:
            raise ValueError("range step must not be zero")
        return spark.range(values.start, values.stop, values.step, num_partitions).withColumnRenamed("id", "value")
    df = spark.createDataFrame([(v,) for v in values], ["value"])
    return df.repartition(num_partitions) if num_partitions else df


def totals(df: DataFrame, col: str, predicate: Column | None = None) -> DataFrame:
    """``n, total, matching_total``: row count, sum, and sum over rows meeting ``predicate``
    (all rows when none is given), in one aggregate."""
    match = predicate if predicate is not None else F.lit(True)
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(col).alias("total"),
                  F.coalesce(F.sum(F.when(match, F.col(col))), F.lit(0)).alias("matching_total"))


def sql_view(df: DataFrame, name: str, query: str | None = None) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` (replacing an older one) and run
    ``query`` against it, or read the view back when no query is given."""
    df.createOrReplaceTempView(name)
    spark = df.sparkSession
    return spark.sql(query) if query else spark.table(name)

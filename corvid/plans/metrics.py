"""Latency-metric reports over a folder holding ``latency_samples``, and the batch
run of the streaming log ingest over ``access_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import metrics as ops
from corvid.session import lasting_path
from corvid.sources.files import read_table
from corvid.streaming.logs import start_log_ingest


def latency_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "latency_samples")


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-counter rate per series in two-minute windows."""
    return ops.counter_rate(latency_samples(spark, data_dir), "2 minutes")


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latency per labelled series in five-minute windows."""
    return ops.mean_latency(latency_samples(spark, data_dir), "5 minutes", 0.1)


def service_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latency per service over its series in five-minute windows."""
    return ops.service_latency(mean_latency(spark, data_dir), 0.1)


def moving_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' request rate and mean latency over the last minutes, every minute."""
    return ops.moving_latency(latency_samples(spark, data_dir), 0.1)


def latency_breaches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, how long and how badly each service was slower than its scaling target."""
    return ops.latency_breaches(latency_samples(spark, data_dir), 0.1)


def log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``access_lines`` as a file stream until it is drained, keeping the parsed
    table and the quarantine current; return the parsed table. Another call goes on where the
    last one stopped."""
    schema = read_table(spark, data_dir, "access_lines").schema
    table = f"{data_dir.rstrip('/')}/access_lines*.parquet"  # a pattern finds single files and folders alike
    stream = spark.readStream.schema(schema).parquet(table)
    base = lasting_path(spark, "log-ingest-stream", table)
    for q in start_log_ingest(stream, f"{base}/requests", f"{base}/quarantine",
                              f"{base}/_checkpoints", available_now=True):
        q.awaitTermination()
    return spark.read.parquet(f"{base}/requests")


# ----------------------------------------------------------------------------- SQL statements
# DuckDB dialect over a ``latency_samples`` view.

def _rate_sql(window_us: int, value: str, where: str) -> str:
    return f"""
WITH s AS (SELECT DISTINCT sample_id, namespace, service, instance, ts, latency_sum, latency_count
           FROM latency_samples WHERE {where}),
w AS (SELECT *, epoch_us(ts) AS t, (epoch_us(ts) // {window_us}) * {window_us} AS ws FROM s),
o AS (SELECT *, lag({value}) OVER (PARTITION BY namespace, service, instance, ws ORDER BY t, sample_id) AS prev FROM w)
SELECT namespace, service, instance, make_timestamp(ws) AS window_start,
       make_timestamp(ws + {window_us}) AS window_end, count(*) AS n_samples,
       CASE WHEN count(*) >= 2 AND max(t) > min(t)
            THEN sum(CASE WHEN prev IS NULL THEN 0 WHEN {value} >= prev THEN {value} - prev ELSE {value} END)::DOUBLE
                 / ((max(t) - min(t)) / 1e6) END AS rate
FROM o GROUP BY ALL"""


COUNTER_RATE_SQL = f"""
SELECT namespace, service, instance, window_start, window_end, n_samples, rate AS count_rate
FROM ({_rate_sql(120_000_000, 'latency_count', 'true')})"""

_LABELLED = "namespace <> '' AND service <> '' AND latency_sum IS NOT NULL"

MEAN_LATENCY_SQL = f"""
SELECT namespace, service, instance, window_start, window_end, s.rate AS sum_rate, c.rate AS count_rate,
       CASE WHEN c.rate <> 0 THEN s.rate / c.rate END AS mean_latency,
       CASE WHEN c.rate <> 0 THEN s.rate / c.rate END > 0.1 AS above_target
FROM ({_rate_sql(300_000_000, 'latency_sum', _LABELLED)}) s
JOIN ({_rate_sql(300_000_000, 'latency_count', _LABELLED)}) c
USING (namespace, service, instance, window_start, window_end)"""

SERVICE_LATENCY_REPORT_SQL = f"""
SELECT namespace, service, window_start, window_end,
       count(*) FILTER (WHERE sum_rate IS NOT NULL AND count_rate IS NOT NULL) AS n_series,
       CASE WHEN sum(count_rate) FILTER (WHERE sum_rate IS NOT NULL AND count_rate IS NOT NULL) <> 0
            THEN sum(sum_rate) FILTER (WHERE sum_rate IS NOT NULL AND count_rate IS NOT NULL)
                 / sum(count_rate) FILTER (WHERE sum_rate IS NOT NULL AND count_rate IS NOT NULL) END AS mean_latency,
       CASE WHEN sum(count_rate) FILTER (WHERE sum_rate IS NOT NULL AND count_rate IS NOT NULL) <> 0
            THEN sum(sum_rate) FILTER (WHERE sum_rate IS NOT NULL AND count_rate IS NOT NULL)
                 / sum(count_rate) FILTER (WHERE sum_rate IS NOT NULL AND count_rate IS NOT NULL) END > 0.1 AS above_target
FROM ({MEAN_LATENCY_SQL}) GROUP BY ALL"""


def _moving_rates_sql(minutes: int) -> str:
    """Rates over the samples of ``minutes`` before each whole minute, every sample counted anew."""
    rate = lambda value: f"""CASE WHEN count(*) >= 2 AND max(t) > min(t) THEN sum(CASE WHEN prev.{value} IS NULL THEN 0
        WHEN o.{value} >= prev.{value} THEN o.{value} - prev.{value} ELSE o.{value} END)::DOUBLE / ((max(t) - min(t)) / 1e6) END"""
    return f"""
SELECT namespace, service, instance, minute_end, {rate('latency_sum')} AS s, {rate('latency_count')} AS c
FROM (SELECT *, lag({{'latency_sum': latency_sum, 'latency_count': latency_count}}) OVER (
        PARTITION BY namespace, service, instance, minute_end ORDER BY t, sample_id) AS prev
      FROM (SELECT x.*, (t // 60000000 + k) * 60000000 AS minute_end
            FROM (SELECT DISTINCT sample_id, namespace, service, instance, epoch_us(ts) AS t, latency_sum, latency_count
                  FROM latency_samples WHERE {_LABELLED}) x, range(1, {minutes + 1}) r(k))) o
GROUP BY ALL"""


MOVING_LATENCY_SQL = f"""
SELECT namespace, service, instance, make_timestamp(minute_end) AS "at", two.c AS request_rate_2m, CASE WHEN two.c <> 0 THEN two.s / two.c END AS mean_latency_2m,
       five.c AS request_rate_5m, CASE WHEN five.c <> 0 THEN five.s / five.c END AS mean_latency_5m,
       CASE WHEN five.c <> 0 THEN five.s / five.c END > 0.1 AS above_target
FROM ({_moving_rates_sql(5)}) five LEFT JOIN ({_moving_rates_sql(2)}) two USING (namespace, service, instance, minute_end)"""

LATENCY_BREACHES_SQL = f"""
WITH m AS (SELECT namespace, service, minute_end, CASE WHEN sum(c) <> 0 THEN sum(s) / sum(c) END AS mean
           FROM ({_moving_rates_sql(5)}) WHERE s IS NOT NULL AND c IS NOT NULL GROUP BY ALL),
r AS (SELECT *, minute_end // 60000000 - row_number() OVER (PARTITION BY namespace, service ORDER BY minute_end) AS run FROM m WHERE mean > 0.1)
SELECT namespace, service, make_timestamp(min(minute_end)) AS started_at, make_timestamp(max(minute_end)) AS ended_at,
       count(*) AS n_minutes, max(mean) AS peak_latency FROM r GROUP BY namespace, service, run"""

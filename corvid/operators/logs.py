"""Access-log ingest and traffic reports.

``parse_lines`` parses every line with JVM-side regular expressions and keeps one row
per line id (re-shipped copies are merged by a single hash aggregate on ``line_id``).
Reports are plain aggregates over the valid rows; distinct counts are exact unless the
``approx_*`` variant is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.logs import hour_of_day, parse_log_columns, rejection_reason, utc_time

PARSED_COLUMNS = ["host", "client_identd", "user_id", "date_time", "method", "endpoint",
                  "protocol", "response_code", "content_size"]


def parse_lines(lines: DataFrame, strict: bool = False, id_col: str = "line_id",
                line_col: str = "line", merge_copies: bool = True) -> DataFrame:
    """``line_id, line, is_valid`` and the nine parsed fields (NULL when invalid).

    With ``merge_copies`` the rows of one line id become one row: lines are parsed where
    they are read, and an aggregate merges the copies, so only the parsed columns that a
    report uses are shuffled. Filters on them cannot be pushed below that aggregate, so
    every line is parsed exactly once. Without it, packing and unpacking the fields does the
    same: a filter pushed below would match the line anew for each field that it checks.
    """
    parsed = parse_log_columns(lines.select(id_col, line_col), line_col, strict)
    cols = [c for c in parsed.columns if c != id_col]
    if not merge_copies:
        return parsed.select(id_col, F.inline(F.array(F.struct(*cols))))
    return parsed.groupBy(id_col).agg(*[F.first(c).alias(c) for c in cols])


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Parsed rows only: ``line_id`` and the nine fields."""
    return parsed.where("is_valid").select("line_id", *PARSED_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines: ``line_id`` and the raw text exactly as stored."""
    return parsed.where(~F.col("is_valid")).select("line_id", "line")


def quarantine_reasons(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``reason, n, example_line_id``: rejected lines (one per line id) by the first rule
    they break, with the lowest line id of each reason as an example to inspect.

    As in :func:`parse_lines`, copies are merged after parsing, so that no text is shuffled and
    the filter cannot repeat the parsing."""
    one = rejection_reason(lines.select(id_col, line_col), line_col).groupBy(id_col).agg(F.first("reason").alias("reason"))
    rejected = one.where(F.col("reason").isNotNull())
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n"),
                                          F.min(id_col).alias("example_line_id"))


def parse_report(parsed: DataFrame) -> DataFrame:
    """``n_read, n_parsed, n_failed`` over one row per line id."""
    return parsed.agg(F.count(F.lit(1)).alias("n_read"),
                      F.count_if("is_valid").alias("n_parsed"),
                      F.count_if(~F.col("is_valid")).alias("n_failed"))


def content_size_stats(logs: DataFrame) -> DataFrame:
    """``avg_size`` (sum div count, truncated), ``min_size``, ``max_size``."""
    return logs.agg(F.expr("sum(content_size) div count(1)").alias("avg_size"),
                    F.min("content_size").alias("min_size"),
                    F.max("content_size").alias("max_size"))


def status_counts(logs: DataFrame) -> DataFrame:
    """``response_code, n``."""
    return logs.groupBy("response_code").agg(F.count(F.lit(1)).alias("n"))


def status_share(logs: DataFrame) -> DataFrame:
    """``response_code, n, share``; the window runs over the few aggregated rows only."""
    counts = status_counts(logs)
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def frequent_hosts(logs: DataFrame, more_than: int = 10, limit: int = 20) -> DataFrame:
    """Hosts with more than ``more_than`` requests, the first ``limit`` in host order."""
    counts = logs.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > more_than).orderBy("host").limit(limit)


def endpoint_hits(logs: DataFrame) -> DataFrame:
    """``endpoint, n`` with endpoints compared exactly as written."""
    return logs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"))


def top_endpoints(logs: DataFrame, k: int = 10, where: Column | None = None) -> DataFrame:
    """``rank, endpoint, n``: the k most requested endpoints, ties by endpoint descending."""
    if where is not None:
        logs = logs.where(where)
    order = [F.desc("n"), F.desc("endpoint")]
    top = endpoint_hits(logs).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "endpoint", "n")


def top_error_endpoints(logs: DataFrame, k: int = 5) -> DataFrame:
    """Top endpoints among replies other than 200 (redirects and 304 count as errors)."""
    return top_endpoints(logs, k, F.col("response_code") != 200)


def top_not_found_endpoints(logs: DataFrame, k: int = 10) -> DataFrame:
    """Top endpoints among 404 replies."""
    return top_endpoints(logs, k, F.col("response_code") == 404)


def unique_hosts(logs: DataFrame) -> DataFrame:
    """``n_hosts``: exact number of distinct host strings."""
    return logs.agg(F.count_distinct("host").alias("n_hosts"))


def approx_unique_hosts(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``n_hosts_estimate`` from a HyperLogLog++ sketch (relative std. error ``rsd``)."""
    return logs.agg(F.approx_count_distinct("host", rsd).cast("double").alias("n_hosts_estimate"))


def with_hour(logs: DataFrame) -> DataFrame:
    return logs.withColumn("hour", hour_of_day(F.col("date_time")))


def hourly_unique_hosts(logs: DataFrame) -> DataFrame:
    """``hour, n_hosts`` pooling all days."""
    return with_hour(logs).groupBy("hour").agg(F.count_distinct("host").alias("n_hosts"))


def approx_hourly_unique_hosts(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``hour, n_hosts_estimate`` from one sketch per hour."""
    return with_hour(logs).groupBy("hour").agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("n_hosts_estimate"))


def hourly_requests_per_host(logs: DataFrame) -> DataFrame:
    """``hour, avg_requests`` = requests div distinct hosts in that hour."""
    return with_hour(logs).groupBy("hour").agg(
        F.expr("count(1) div count(DISTINCT host)").alias("avg_requests"))


def not_found_count(logs: DataFrame, code: int = 404) -> DataFrame:
    """``n``: number of replies with ``code``."""
    return logs.agg(F.count_if(F.col("response_code") == code).alias("n"))


def hourly_not_found(logs: DataFrame, code: int = 404) -> DataFrame:
    """``hour, n`` for hours with at least one reply of ``code``."""
    return (with_hour(logs.where(F.col("response_code") == code))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("n")))


def not_found_endpoints(logs: DataFrame, code: int = 404, limit: int = 30) -> DataFrame:
    """First ``limit`` distinct endpoints (binary order) that returned ``code``."""
    return (logs.where(F.col("response_code") == code).select("endpoint").distinct()
            .orderBy("endpoint").limit(limit))


def hourly_traffic_profile(logs: DataFrame) -> DataFrame:
    """Per hour: requests, distinct hosts, requests per host and 404s, in one aggregate."""
    return with_hour(logs).groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("host").alias("n_hosts"),
        F.count_if(F.col("response_code") == 404).alias("n_not_found"),
    ).select("hour", "n_requests", "n_hosts",
             F.expr("n_requests div n_hosts").alias("avg_requests"), "n_not_found")


def long_report(parse_counts: DataFrame, logs: DataFrame) -> DataFrame:
    """All reports as ``report, item, value`` rows; NULL values are left out.

    The per-hour figures come from one grouped aggregate and the global ones from one
    global aggregate; repeated subtrees reuse one exchange, so the valid rows are
    scanned a fixed number of times.
    """
    def rows(df: DataFrame, report: str, item: Column, value: str) -> DataFrame:
        return df.select(F.lit(report).alias("report"), item.cast("string").alias("item"),
                         F.col(value).cast("bigint").alias("value"))

    totals = logs.agg(F.expr("sum(content_size) div count(1)").alias("avg"),
                      F.min("content_size").alias("min"), F.max("content_size").alias("max"),
                      F.count_distinct("host").alias("hosts"),
                      F.count_if(F.col("response_code") == 404).alias("not_found"))
    hourly = hourly_traffic_profile(logs)
    parts = [
        rows(parse_counts, "parse", F.lit("read"), "n_read"),
        rows(parse_counts, "parse", F.lit("parsed"), "n_parsed"),
        rows(parse_counts, "parse", F.lit("failed"), "n_failed"),
        rows(totals, "size", F.lit("avg"), "avg"),
        rows(totals, "size", F.lit("min"), "min"),
        rows(totals, "size", F.lit("max"), "max"),
        rows(status_counts(logs), "status", F.col("response_code"), "n"),
        rows(totals, "hosts", F.lit(""), "hosts"),
        rows(hourly, "hourly_hosts", F.col("hour"), "n_hosts"),
        rows(hourly, "hourly_requests_per_host", F.col("hour"), "avg_requests"),
        rows(totals, "not_found", F.lit(""), "not_found"),
        rows(hourly.where(F.col("n_not_found") > 0), "hourly_not_found", F.col("hour"), "n_not_found"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def host_sessions(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``host, started_at, ended_at, n_requests, n_endpoints, bytes, entry_endpoint``: each host's valid
    requests of ``parsed`` (with ``line``) in visits. Requests at most ``gap_minutes`` apart belong
    together; times are in UTC.

    Requests of a host within one slot of ``gap_minutes`` always share a visit. So requests are first
    summed up by host, slot and endpoint, which spreads a busy host over many tasks; visits are
    then made of slots, of which a host has a few dozen a day.
    """
    requests = parsed.where("is_valid").select("line_id", "host", "endpoint", "content_size", utc_time(
        F.col("date_time"), F.col("line")).alias("at"))
    seconds = F.unix_seconds(F.col("at").cast("timestamp"))
    first = F.min(F.struct("at", "line_id")).alias("first")
    hits = requests.groupBy("host", F.floor(seconds / (60 * gap_minutes)).alias("slot"), "endpoint").agg(
        first, F.max("at").alias("last"), F.count("*").alias("n"), F.sum("content_size").alias("bytes"))
    slots = hits.groupBy("host", "slot").agg(F.min("first.at").alias("start"), F.max("last").alias("end"))
    in_order = Window.partitionBy("host").orderBy("slot")
    before = F.lag("end").over(in_order)
    opens = before.isNull() | (F.col("start") > before + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes)))
    slots = slots.withColumn("opened", F.when(opens, F.col("start"))).select(
        "host", "slot", F.max("opened").over(in_order).alias("started_at"))
    by_endpoint = hits.join(slots, ["host", "slot"]).groupBy("host", "started_at", "endpoint").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    return by_endpoint.groupBy("host", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("n_requests"), F.count("*").alias("n_endpoints"),
        F.sum("bytes").alias("bytes"), F.min(F.struct("first", "endpoint"))["endpoint"].alias("entry_endpoint"))

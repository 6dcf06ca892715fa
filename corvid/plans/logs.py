"""Access-log jobs over a folder holding the ``access_lines`` table.

``log_ingest_job`` is the batch ingest: it merges re-shipped lines, writes the parsed
table and the quarantine (both replaced on every run, so a rerun on the same input
leaves them unchanged) and reports the counts. The report functions named after each
query take ``(spark, data_dir)`` and work on the valid rows of that ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.functions import logs as logfn
from corvid.operators import logs as ops
from corvid.session import work_path
from corvid.sources.files import read_table


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def parsed_lines(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """One parsed row per distinct line id."""
    return ops.parse_lines(access_lines(spark, data_dir), strict)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid request rows, one per line id."""
    return ops.valid_requests(parsed_lines(spark, data_dir))


def ingest(spark: SparkSession, raw: DataFrame, parsed_path: str, quarantine_path: str) -> DataFrame:
    """Parse raw lines once; replace the parsed table (keyed by ``line_id``, one row per
    shipped line) and the quarantine table; return ``n_read, n_parsed, n_failed``.

    The parse result is written once (to a staging folder in the shared work area) and
    both tables and the report are read from it, so nothing is parsed twice and a lost
    executor only recomputes its own tasks.
    """
    parsed = ops.parse_lines(raw)
    staged = work_path(spark, "log-parse-stage")
    parsed.write.mode("overwrite").parquet(staged)
    stage = spark.read.parquet(staged)
    ops.valid_requests(stage).write.mode("overwrite").parquet(parsed_path)
    ops.quarantine(stage).write.mode("overwrite").parquet(quarantine_path)
    return ops.parse_report(stage)


def log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch ingest into fresh tables and return the parsed table; the counts of
    lines read, parsed and rejected are written beside it."""
    base = work_path(spark, "log-ingest")
    ingest(spark, access_lines(spark, data_dir), f"{base}/requests", f"{base}/quarantine").write.parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/requests")


def log_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest once, then build every report from the written parsed table."""
    base = work_path(spark, "log-analysis")
    counts = ingest(spark, access_lines(spark, data_dir), f"{base}/requests", f"{base}/quarantine")
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    return ops.long_report(counts, spark.read.parquet(f"{base}/requests"))


def host_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's requests in visits, across all servers and days."""
    return ops.host_sessions(parsed_lines(spark, data_dir))


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quarantine(parsed_lines(spark, data_dir))


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines counted by the first rule they break."""
    return ops.quarantine_reasons(access_lines(spark, data_dir))


def parse_log_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_lines(spark, data_dir, strict=True).drop("line")


def parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_report(parsed_lines(spark, data_dir))


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.content_size_stats(requests(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.status_counts(requests(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.status_share(requests(spark, data_dir))


def frequent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.frequent_hosts(requests(spark, data_dir), 10, 20)


def endpoint_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.endpoint_hits(requests(spark, data_dir))


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_endpoints(requests(spark, data_dir), 10)


def top_error_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_error_endpoints(requests(spark, data_dir), 5)


def top_not_found_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_not_found_endpoints(requests(spark, data_dir), 10)


def unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unique_hosts(requests(spark, data_dir))


def approx_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_unique_hosts(requests(spark, data_dir))


def hourly_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_unique_hosts(requests(spark, data_dir))


def approx_hourly_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_hourly_unique_hosts(requests(spark, data_dir))


def hourly_requests_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_requests_per_host(requests(spark, data_dir))


def not_found_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.not_found_count(requests(spark, data_dir))


def hourly_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_not_found(requests(spark, data_dir))


def not_found_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.not_found_endpoints(requests(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_traffic_profile(requests(spark, data_dir))


# ----------------------------------------------------------------------------- SQL statements
# DuckDB dialect over an ``access_lines`` view. RE2 has no \v in \s, so the ASCII
# white-space classes are spelled out.

_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"
_LINE = logfn.LOG_LINE_PATTERN.replace(r"\S", _NWS).replace(r"\s", _WS).replace(r"\d", "[0-9]")
_MONTHS = "[" + ", ".join(f"'{m}'" for m in logfn.MONTHS) + "]"

PARSED_LINES_SQL = f"""
WITH l AS (SELECT line_id, any_value(line) AS line FROM access_lines GROUP BY line_id),
m AS (SELECT line_id, line, regexp_matches(line, '{_LINE}') AS ok,
             regexp_extract(line, '{_LINE}', ['host', 'ident', 'usr', 'd', 'mon', 'y', 'hh', 'mi', 'ss', 'req', 'status', 'size']) AS f
      FROM l),
t AS (SELECT line_id, line, ok, f,
             regexp_extract_all(f.req, '{_NWS}+') AS tok,
             CASE WHEN ok AND try_cast(f.ss AS INT) < 60 THEN try(make_timestamp(try_cast(f.y AS BIGINT), list_position({_MONTHS}, f.mon), try_cast(f.d AS BIGINT), try_cast(f.hh AS BIGINT), try_cast(f.mi AS BIGINT), try_cast(f.ss AS DOUBLE))) END AS ts,
             CASE WHEN f.size = '-' THEN 0 WHEN regexp_matches(f.size, '^[0-9]+$') THEN try_cast(f.size AS BIGINT) END AS sz
      FROM m),
v AS (SELECT *, coalesce(ok AND len(tok) >= 2 AND ts IS NOT NULL AND sz IS NOT NULL, false) AS is_valid FROM t)
SELECT line_id, line, is_valid,
       CASE WHEN is_valid THEN f.host END AS host,
       CASE WHEN is_valid THEN f.ident END AS client_identd,
       CASE WHEN is_valid THEN f.usr END AS user_id,
       CASE WHEN is_valid THEN ts END AS date_time,
       CASE WHEN is_valid THEN tok[1] END AS method,
       CASE WHEN is_valid THEN tok[2] END AS endpoint,
       CASE WHEN is_valid THEN (CASE WHEN len(tok) >= 3 AND starts_with(tok[-1], 'HTTP/') THEN tok[-1] ELSE '' END) END AS protocol,
       CASE WHEN is_valid THEN try_cast(f.status AS INT) END AS response_code,
       CASE WHEN is_valid THEN sz END AS content_size,
       regexp_matches(f.req, '^{_NWS}+ {_NWS}+({_WS}+{_NWS}+)?$') AS strict_shape
FROM v"""

_VALID = f"(SELECT * FROM ({PARSED_LINES_SQL}) WHERE is_valid)"

REQUESTS_SQL = f"""
SELECT line_id, host, client_identd, user_id, date_time, method, endpoint, protocol, response_code, content_size
FROM {_VALID}"""

PARSE_LOG_STRICT_SQL = f"""
SELECT line_id, is_valid AND strict_shape AS is_valid,
       CASE WHEN is_valid AND strict_shape THEN host END, CASE WHEN is_valid AND strict_shape THEN client_identd END,
       CASE WHEN is_valid AND strict_shape THEN user_id END, CASE WHEN is_valid AND strict_shape THEN date_time END,
       CASE WHEN is_valid AND strict_shape THEN method END, CASE WHEN is_valid AND strict_shape THEN endpoint END,
       CASE WHEN is_valid AND strict_shape THEN protocol END, CASE WHEN is_valid AND strict_shape THEN response_code END,
       CASE WHEN is_valid AND strict_shape THEN content_size END
FROM ({PARSED_LINES_SQL})"""

LOG_QUARANTINE_SQL = f"SELECT line_id, line FROM ({PARSED_LINES_SQL}) WHERE NOT is_valid"

PARSE_REPORT_SQL = f"""
SELECT count(*) AS n_read, count(*) FILTER (WHERE is_valid) AS n_parsed,
       count(*) FILTER (WHERE NOT is_valid) AS n_failed FROM ({PARSED_LINES_SQL})"""

CONTENT_SIZE_STATS_SQL = f"""
SELECT (sum(content_size) // count(*))::BIGINT AS avg_size, min(content_size) AS min_size,
       max(content_size) AS max_size FROM {_VALID}"""

STATUS_COUNTS_SQL = f"SELECT response_code, count(*) AS n FROM {_VALID} GROUP BY 1"

STATUS_SHARE_SQL = f"""
SELECT response_code, n, n / sum(n) OVER () AS share FROM ({STATUS_COUNTS_SQL})"""

FREQUENT_HOSTS_SQL = f"""
SELECT host, count(*) AS n FROM {_VALID} GROUP BY host HAVING count(*) > 10 ORDER BY host LIMIT 20"""

ENDPOINT_HITS_SQL = f"SELECT endpoint, count(*) AS n FROM {_VALID} GROUP BY endpoint"


def _top_endpoints_sql(where: str, k: int) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY n DESC, endpoint DESC)::INT AS rank, endpoint, n
FROM (SELECT endpoint, count(*) AS n FROM {_VALID} WHERE {where} GROUP BY endpoint)
ORDER BY n DESC, endpoint DESC LIMIT {k}"""


TOP_ENDPOINTS_SQL = _top_endpoints_sql("true", 10)
TOP_ERROR_ENDPOINTS_SQL = _top_endpoints_sql("response_code <> 200", 5)
TOP_NOT_FOUND_ENDPOINTS_SQL = _top_endpoints_sql("response_code = 404", 10)

UNIQUE_HOSTS_SQL = f"SELECT count(DISTINCT host) AS n_hosts FROM {_VALID}"

HOURLY_UNIQUE_HOSTS_SQL = f"""
SELECT hour(date_time)::INT AS hour, count(DISTINCT host) AS n_hosts FROM {_VALID} GROUP BY 1"""

HOURLY_REQUESTS_PER_HOST_SQL = f"""
SELECT hour(date_time)::INT AS hour, (count(*) // count(DISTINCT host))::BIGINT AS avg_requests
FROM {_VALID} GROUP BY 1"""

NOT_FOUND_COUNT_SQL = f"SELECT count(*) FILTER (WHERE response_code = 404) AS n FROM {_VALID}"

HOURLY_NOT_FOUND_SQL = f"""
SELECT hour(date_time)::INT AS hour, count(*) AS n FROM {_VALID} WHERE response_code = 404 GROUP BY 1"""

NOT_FOUND_ENDPOINTS_SQL = f"""
SELECT DISTINCT endpoint FROM {_VALID} WHERE response_code = 404 ORDER BY endpoint LIMIT 30"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
SELECT hour(date_time)::INT AS hour, count(*) AS n_requests, count(DISTINCT host) AS n_hosts,
       (count(*) // count(DISTINCT host))::BIGINT AS avg_requests,
       count(*) FILTER (WHERE response_code = 404) AS n_not_found
FROM {_VALID} GROUP BY 1"""

LOG_ANALYSIS_SQL = f"""
SELECT 'parse' AS report, 'read' AS item, n_read AS value FROM ({PARSE_REPORT_SQL})
UNION ALL SELECT 'parse', 'parsed', n_parsed FROM ({PARSE_REPORT_SQL})
UNION ALL SELECT 'parse', 'failed', n_failed FROM ({PARSE_REPORT_SQL})
UNION ALL SELECT 'size', 'avg', avg_size FROM ({CONTENT_SIZE_STATS_SQL}) WHERE avg_size IS NOT NULL
UNION ALL SELECT 'size', 'min', min_size FROM ({CONTENT_SIZE_STATS_SQL}) WHERE min_size IS NOT NULL
UNION ALL SELECT 'size', 'max', max_size FROM ({CONTENT_SIZE_STATS_SQL}) WHERE max_size IS NOT NULL
UNION ALL SELECT 'status', response_code::VARCHAR, n FROM ({STATUS_COUNTS_SQL})
UNION ALL SELECT 'hosts', '', n_hosts FROM ({UNIQUE_HOSTS_SQL})
UNION ALL SELECT 'hourly_hosts', hour::VARCHAR, n_hosts FROM ({HOURLY_UNIQUE_HOSTS_SQL})
UNION ALL SELECT 'hourly_requests_per_host', hour::VARCHAR, avg_requests FROM ({HOURLY_REQUESTS_PER_HOST_SQL})
UNION ALL SELECT 'not_found', '', n FROM ({NOT_FOUND_COUNT_SQL})
UNION ALL SELECT 'hourly_not_found', hour::VARCHAR, n FROM ({HOURLY_NOT_FOUND_SQL})"""

HOST_SESSIONS_SQL = f"""
WITH r AS (SELECT *, date_time - CASE WHEN o[1] = '-' THEN -1 ELSE 1 END * (o[2:3]::INT * INTERVAL 1 HOUR + o[4:5]::INT * INTERVAL 1 MINUTE) AS utc
           FROM (SELECT *, regexp_extract(line, '\\s([+-][0-9]{{4}})\\] "', 1) AS o FROM ({PARSED_LINES_SQL}) WHERE is_valid)),
g AS (SELECT *, lag(utc) OVER (PARTITION BY host ORDER BY utc, line_id) AS prev FROM r),
s AS (SELECT *, count(*) FILTER (WHERE prev IS NULL OR utc > prev + INTERVAL 30 MINUTE) OVER (
        PARTITION BY host ORDER BY utc, line_id) AS session FROM g)
SELECT host, min(utc) AS started_at, max(utc) AS ended_at, count(*) AS n_requests, count(DISTINCT endpoint) AS n_endpoints,
       sum(content_size)::BIGINT AS bytes, first(endpoint ORDER BY utc, line_id) AS entry_endpoint
FROM s GROUP BY host, session"""

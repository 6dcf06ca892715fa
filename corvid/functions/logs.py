"""Column expressions that parse Common Log Format lines.

A line is valid when, from its first character, it reads
``host identd user [dd/Mon/yyyy:HH:mm:ss ±hhmm] "request" status size`` with single
spaces, a three-digit status and a non-white-space size; anything after the size is
ignored. The request runs to the last quote that is followed by `` status size``.

The line is matched once with ``rlike`` and split into its fields with one
``regexp_replace``; a separator collision falls back to per-field extraction, so the
common path evaluates the pattern twice per line, not once per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

LOG_LINE_PATTERN = (
    r"(?s)^(\S+) (\S+) (\S+) \[(\d{2})/(" + "|".join(MONTHS) + r")/(\d{4}):(\d{2}):(\d{2}):(\d{2})"
    r"\s[+-]\d{4}\] \"(.*)\" (\d{3}) (\S+)"
)
FIELD_NAMES = ["host", "client_identd", "user_id", "day", "month", "year", "hour", "minute",
               "second", "request", "status", "size"]
_SEP = "\u0000"
# Strict request: method, one space, endpoint, optionally white space and one protocol token.
STRICT_REQUEST_PATTERN = r"^\S+ \S+(\s+\S+)?$"


_TEMPLATE = _SEP.join(f"${i}" for i in range(1, len(FIELD_NAMES) + 1))


def month_number(abbrev: Column) -> Column:
    """'Jan' -> 1 ... 'Dec' -> 12, NULL otherwise."""
    mapping = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return mapping[abbrev]


def log_timestamp(f: dict[str, Column]) -> Column:
    """Wall-clock time as written (offset ignored); NULL for impossible dates."""
    sec = f["second"].cast("int")
    ts = F.try_make_timestamp_ntz(f["year"].cast("int"), month_number(f["month"]),
                                  f["day"].cast("int"), f["hour"].cast("int"),
                                  f["minute"].cast("int"), sec)
    return F.when(sec < 60, ts)


def content_size(size: Column) -> Column:
    """'-' -> 0, a decimal integer -> its value, anything else -> NULL."""
    return F.when(size == "-", F.lit(0).cast("bigint")).when(
        size.rlike(r"^[0-9]+$"), size.try_cast("bigint"))


def utc_time(date_time: Column, line: Column) -> Column:
    """The time of a valid line in UTC: as written, minus the offset behind it (±hhmm)."""
    offset = F.regexp_extract(line, r"^\S+ \S+ \S+ \[\S+\s([+-]\d{4})\]", 1)
    part = lambda at: F.concat(F.substring(offset, 1, 1), F.substring(offset, at, 2)).cast("int")
    return date_time - F.make_dt_interval(F.lit(0), part(2), part(4))


PARSED_FIELDS = ["host", "client_identd", "user_id", "date_time", "method", "endpoint",
                 "protocol", "response_code", "content_size"]


def _parse_stage(df: DataFrame, line_col: str) -> DataFrame:
    """Staged raw fields: match flag, string fields, typed time and size, request tokens."""
    keep = df.columns
    line = F.col(line_col)
    staged = df.select(*keep, line.rlike(LOG_LINE_PATTERN).alias("_ok"),
                       F.split(F.regexp_replace(line, LOG_LINE_PATTERN + ".*", _TEMPLATE), _SEP, -1)
                       .alias("_parts"))
    clean = F.size("_parts") == len(FIELD_NAMES)
    staged = staged.select(*keep, "_ok", *[
        F.when(F.col("_ok"), F.when(clean, F.col("_parts")[i]).otherwise(
            F.regexp_extract(line, LOG_LINE_PATTERN, i + 1))).alias(f"_{name}")
        for i, name in enumerate(FIELD_NAMES)])
    f = {name: F.col(f"_{name}") for name in FIELD_NAMES}
    return staged.select(*keep, "_ok", *[f[n] for n in ("host", "client_identd", "user_id", "status")],
                         F.col("_request").alias("_request"),
                         log_timestamp(f).alias("_date_time"),
                         content_size(f["size"]).alias("_content_size"),
                         F.regexp_extract_all(f["request"], F.lit(r"\S+"), 0).alias("_tokens"))


def parse_log_columns(df: DataFrame, line_col: str = "line", strict: bool = False) -> DataFrame:
    """Append ``is_valid`` and the nine typed fields (NULL when invalid) to ``df``.

    The work is staged over several projections - match and split once, then derive the
    fields from the pieces, then check validity - so the optimizer keeps each regular
    expression evaluated once per line instead of inlining it into every field.
    """
    keep = df.columns
    staged = _parse_stage(df, line_col)
    n_tok = F.size("_tokens")
    last = F.try_element_at("_tokens", F.lit(-1))
    valid = (F.col("_ok") & (n_tok >= 2) & F.col("_date_time").isNotNull()
             & F.col("_content_size").isNotNull())
    if strict:
        valid = valid & F.col("_request").rlike(STRICT_REQUEST_PATTERN)
    staged = staged.withColumn("is_valid", F.coalesce(valid, F.lit(False)))

    def kept(c: Column, name: str) -> Column:
        return F.when(F.col("is_valid"), c).alias(name)

    return staged.select(
        *keep, "is_valid",
        kept(F.col("_host"), "host"),
        kept(F.col("_client_identd"), "client_identd"),
        kept(F.col("_user_id"), "user_id"),
        kept(F.col("_date_time"), "date_time"),
        kept(F.try_element_at("_tokens", F.lit(1)), "method"),
        kept(F.try_element_at("_tokens", F.lit(2)), "endpoint"),
        kept(F.when((n_tok >= 3) & last.startswith("HTTP/"), last).otherwise(F.lit("")), "protocol"),
        kept(F.col("_status").cast("int"), "response_code"),
        kept(F.col("_content_size"), "content_size"),
    )


def rejection_reason(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Append ``reason``: the first rule a line breaks, or NULL for a valid line.

    Reasons: ``empty`` (nothing but white space), ``shape`` (not host, identd, user,
    bracketed time, quoted request, three-digit status and size), ``date`` (impossible
    date or time), ``size`` (size neither '-' nor a decimal integer), ``request``
    (fewer than a method and an endpoint).
    """
    keep = df.columns
    staged = _parse_stage(df, line_col)
    line = F.col(line_col)
    reason = (F.when(line.isNull() | (F.trim(line, F.lit(" \t\n\x0B\f\r")) == ""), F.lit("empty"))
              .when(~F.col("_ok"), F.lit("shape"))
              .when(F.col("_date_time").isNull(), F.lit("date"))
              .when(F.col("_content_size").isNull(), F.lit("size"))
              .when(F.size("_tokens") < 2, F.lit("request")))
    return staged.select(*keep, reason.alias("reason"))


def hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of a timestamp as written."""
    return F.hour(ts)

"""Windowed rates of cumulative counters (request counts and time spent).

A series is identified by its label columns. For every series and window the distinct
samples are gathered into one small array (its size is the scrapes in one window),
the array is sorted by (ts, sample id) and the increase is summed over
consecutive pairs, a drop counting as a restart from zero. The same expression serves
batch and streaming inputs, so the streaming report equals the batch one on closed
windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["namespace", "service", "instance"]


def event_time(ts: str = "ts") -> Column:
    """The sample time as a session-time-zone timestamp (windows and watermarks need it)."""
    return F.col(ts).cast("timestamp")


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def _increase(samples: Column, field: str) -> Column:
    """Sum of consecutive increases of ``field`` in a sorted sample array; a drop is a
    restart, so the new value itself is the increase."""
    n = F.size(samples)
    deltas = F.zip_with(
        F.slice(samples, F.lit(1), n - 1), F.slice(samples, F.lit(2), n - 1),
        lambda a, b: F.when(b[field] >= a[field], b[field] - a[field]).otherwise(b[field]))
    return F.aggregate(deltas, F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def _rate(samples: Column, field: str) -> Column:
    n = F.size(samples)
    elapsed = (F.element_at(samples, -1)["t"] - F.element_at(samples, 1)["t"]) / 1e6
    return F.when((n >= 2) & (elapsed > 0), _increase(samples, field) / elapsed)


def window_samples(samples: DataFrame, window: str, values: Sequence[str],
                   labels: Sequence[str] = SERIES, ts: str = "ts",
                   id_col: str = "sample_id") -> DataFrame:
    """``labels, window_start, window_end, samples``: per series and half-open window,
    the distinct samples sorted by (time, sample id)."""
    is_ts = samples.schema[ts].dataType.typeName() == "timestamp"
    t = F.col(ts) if is_ts else event_time(ts)
    entry = F.struct(_micros(t).alias("t"), F.col(id_col).alias("id"),
                     *[F.col(v).alias(v) for v in values])
    # collect_set drops repeated samples while aggregating (also in the partial,
    # map-side step), so re-shipped copies never pile up in a group.
    grouped = samples.groupBy(*labels, F.window(t, window).alias("w")).agg(
        F.collect_set(entry).alias("samples"))
    return grouped.select(*labels, F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"),
                          F.array_sort("samples").alias("samples"))


def counter_rate(samples: DataFrame, window: str = "2 minutes", col: str = "latency_count",
                 labels: Sequence[str] = SERIES) -> DataFrame:
    """Per-second growth of a counter per series and window (NULL with fewer than two
    samples or no elapsed time; no extrapolation to the window edges)."""
    w = window_samples(samples, window, [col], labels)
    return w.select(*labels, "window_start", "window_end",
                    F.size("samples").cast("bigint").alias("n_samples"),
                    _rate(F.col("samples"), col).alias("count_rate"))


def labelled_samples(samples: DataFrame) -> DataFrame:
    """Samples that count for latency: non-empty namespace and service, known sum."""
    return samples.where((F.col("namespace") != "") & (F.col("service") != "")
                         & F.col("latency_sum").isNotNull())


def latency_from_windows(w: DataFrame, target: float = 0.1,
                         labels: Sequence[str] = SERIES) -> DataFrame:
    """Rates of both counters and their ratio from windowed sample arrays."""
    rates = w.select(*labels, "window_start", "window_end",
                     _rate(F.col("samples"), "latency_sum").alias("sum_rate"),
                     _rate(F.col("samples"), "latency_count").alias("count_rate"))
    mean = F.when(F.col("count_rate") != 0, F.col("sum_rate") / F.col("count_rate"))
    return rates.withColumn("mean_latency", mean).withColumn(
        "above_target", F.col("mean_latency") > target)


def mean_latency(samples: DataFrame, window: str = "5 minutes", target: float = 0.1,
                 labels: Sequence[str] = SERIES) -> DataFrame:
    """Mean latency per labelled series and window: rate of time spent over rate of
    requests, flagged above ``target`` seconds."""
    w = window_samples(labelled_samples(samples), window, ["latency_sum", "latency_count"], labels)
    return latency_from_windows(w, target, labels)


def service_latency(series_latency: DataFrame, target: float = 0.1,
                    group: Sequence[str] = ("namespace", "service")) -> DataFrame:
    """Per service and window: summed rates over its series with both rates known."""
    known = F.col("sum_rate").isNotNull() & F.col("count_rate").isNotNull()
    agg = series_latency.groupBy(*group, "window_start", "window_end").agg(
        F.count_if(known).alias("n_series"),
        F.sum(F.when(known, F.col("sum_rate"))).alias("_s"),
        F.sum(F.when(known, F.col("count_rate"))).alias("_c"))
    mean = F.when((F.col("n_series") > 0) & (F.col("_c") != 0), F.col("_s") / F.col("_c"))
    return agg.select(*group, "window_start", "window_end", "n_series",
                      mean.alias("mean_latency"), (mean > target).alias("above_target"))


def minute_states(samples: DataFrame, labels: Sequence[str] = SERIES) -> DataFrame:
    """``labels, at, state``: what each series' samples of one minute contribute to any longer
    window: their first and last sample, their number and the increase of both counters. ``at``
    lies within the minute and carries its event time, so a stream can window it again."""
    entry = F.struct(_micros(event_time()).alias("t"), F.col("sample_id").alias("id"), "latency_sum", "latency_count")
    # A cast would drop the watermark that a stream's time column carries.
    time = F.col("ts") if samples.schema["ts"].dataType.typeName() == "timestamp" else event_time()
    minutes = labelled_samples(samples).groupBy(*labels, F.window(time, "1 minute").alias("w")).agg(
        F.array_sort(F.collect_set(entry)).alias("samples"))
    s = F.col("samples")
    state = F.struct(F.element_at(s, 1).alias("first"), F.element_at(s, -1).alias("last"), F.size(s).alias("n"),
                     _increase(s, "latency_sum").alias("latency_sum"), _increase(s, "latency_count").alias("latency_count"))
    return minutes.select(*labels, F.window_time("w").alias("at"), state.alias("state"))


def _merged_rate(states: Column, field: str) -> Column:
    """Rate over consecutive states: their own increases and those between one's last sample and the
    next one's first, a drop counting as a restart from zero."""
    n = F.size(states)
    between = F.zip_with(F.slice(states, F.lit(1), n - 1), F.slice(states, F.lit(2), n - 1), lambda a, b: F.when(
        b["first"][field] >= a["last"][field], b["first"][field] - a["last"][field]).otherwise(b["first"][field]))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    elapsed = (F.element_at(states, -1)["last"]["t"] - F.element_at(states, 1)["first"]["t"]) / 1e6
    increase = total(F.transform(states, lambda s: s[field])) + F.when(n >= 2, total(between)).otherwise(0.0)
    # One guard keeps the lookups away from empty arrays.
    return F.when(n >= 1, F.when((total(F.transform(states, lambda s: s["n"])) >= 2) & (elapsed > 0), increase / elapsed))


def moving_rates(samples: DataFrame, labels: Sequence[str] = SERIES) -> DataFrame:
    """``labels, at``, and for the last two and the last five minutes before each whole minute ``at``
    the rates of both counters: ``sum_rate_2m``, ``count_rate_2m``, ``sum_rate_5m``, ``count_rate_5m``.

    Samples are reduced to one state for each minute; only these small states are put into the
    overlapping windows and merged there. Works on tables and on streams."""
    window = F.window("at", "5 minutes", "1 minute").alias("w")
    merged = minute_states(samples, labels).groupBy(*labels, window).agg(F.array_sort(F.collect_list(F.struct(
        F.col("state.first.t").alias("t"), "state"))).alias("states"))
    recent = F.unix_micros("w.end") - 120_000_000
    merged = merged.select(*labels, F.col("w.end").alias("at"), F.transform("states", lambda s: s["state"]).alias("all"),
                           F.transform(F.filter("states", lambda s: s["t"] >= recent), lambda s: s["state"]).alias("late"))
    return merged.select(*labels, "at", *[_merged_rate(F.col(states), f"latency_{field}").alias(f"{field}_rate_{name}")
                                          for states, name in (("late", "2m"), ("all", "5m")) for field in ("sum", "count")])


def moving_latency(samples: DataFrame, target: float = 0.1, labels: Sequence[str] = SERIES) -> DataFrame:
    """Every minute, each series' request rate and mean latency over the last two and five minutes,
    flagged if the latter is above ``target`` seconds."""
    def mean(name: str) -> Column:
        return F.when(F.col(f"count_rate_{name}") != 0, F.col(f"sum_rate_{name}") / F.col(f"count_rate_{name}"))

    columns = [c for name in ("2m", "5m") for c in (F.col(f"count_rate_{name}").alias(f"request_rate_{name}"),
                                                    mean(name).alias(f"mean_latency_{name}"))]
    return moving_rates(samples, labels).select(*labels, "at", *columns, (mean("5m") > target).alias("above_target"))


def latency_breaches(samples: DataFrame, target: float = 0.1, group: Sequence[str] = ("namespace", "service")) -> DataFrame:
    """``group, started_at, ended_at, n_minutes, peak_latency``: each longest run of whole minutes at
    which a service's mean latency over the last five minutes is above ``target``. A minute
    without a mean ends a run, like one at or below the target."""
    known = F.col("sum_rate_5m").isNotNull() & F.col("count_rate_5m").isNotNull()
    means = moving_rates(samples).where(known).groupBy(*group, "at").agg(
        F.sum("sum_rate_5m").alias("s"), F.sum("count_rate_5m").alias("c"))
    slow = means.select(*group, "at", F.when(F.col("c") != 0, F.col("s") / F.col("c")).alias("mean")).where(F.col("mean") > target)
    # Within a run, minutes and their numbers grow alike. A service has one row a minute here.
    number = F.row_number().over(Window.partitionBy(*group).orderBy("at"))
    run = F.floor(F.unix_micros("at") / 60_000_000) - number
    return slow.withColumn("run", run).groupBy(*group, "run").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("n_minutes"),
        F.max("mean").alias("peak_latency")).drop("run")

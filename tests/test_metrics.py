import datetime as dt

import pytest

from comparison import assert_same_rows, duck_rows, spark_rows
from corvid.operators import metrics as ops
from corvid.plans import metrics as plans
from corvid.streaming.latency import start_mean_latency_stream, start_moving_latency_stream

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
SCHEMA = ("sample_id bigint, namespace string, service string, instance string, ts timestamp_ntz, "
          "latency_sum double, latency_count bigint, received_at timestamp_ntz")


def samples(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_restart_and_rates(spark):
    rows = [(i, "ns", "svc", "pod", T0 + dt.timedelta(seconds=30 * i), s, c, T0 + dt.timedelta(seconds=30 * i))
            for i, (s, c) in enumerate([(1.0, 10), (3.0, 20), (1.0, 5), (4.0, 20)])]
    rows.append(rows[1])  # an exact repeat counts once
    df = samples(spark, rows)
    r = ops.mean_latency(df).first()
    assert abs(r.count_rate - 1 / 3) < 1e-12 and abs(r.mean_latency - 0.2) < 1e-12 and r.above_target
    rates = ops.counter_rate(df).orderBy("window_start").collect()
    assert [x.n_samples for x in rates] == [4] and abs(rates[0].count_rate - 1 / 3) < 1e-12


def test_single_sample_and_empty_labels(spark):
    rows = [(1, "", "svc", "a", T0, 1.0, 1, T0), (2, "ns", "svc", "b", T0, 1.0, 1, T0)]
    df = samples(spark, rows)
    got = ops.mean_latency(df).collect()
    assert len(got) == 1 and got[0].sum_rate is None and got[0].mean_latency is None and got[0].above_target is None
    assert ops.counter_rate(df).count() == 2
    rep = ops.service_latency(ops.mean_latency(df)).first()
    assert rep.n_series == 0 and rep.mean_latency is None


def test_metric_queries_match_sql(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        for name in ("counter_rate", "mean_latency", "service_latency_report", "moving_latency", "latency_breaches_job"):
            got = spark_rows(getattr(plans, name)(spark, folder))
            sql = getattr(plans, name.upper().removesuffix("_JOB") + "_SQL")
            assert_same_rows(got, duck_rows(sql, folder, ["latency_samples"]))


def test_moving_latency_equals_mean_latency_at_whole_windows(spark, sf_small):
    columns = ["namespace", "service", "instance"]
    moving = plans.moving_latency(spark, sf_small).where("minute(at) % 5 = 0").select(*columns, "at", "request_rate_5m", "mean_latency_5m")
    whole = plans.mean_latency(spark, sf_small).select(*columns, "window_end", "count_rate", "mean_latency")
    assert_same_rows(spark_rows(moving), spark_rows(whole))


def test_breaches_end_at_minutes_without_a_mean(spark):
    # Two samples a minute, 0.5 s a request; the series is silent from minute 10 to 19.
    rows = [(2 * m + i, "ns", "svc", "a", T0 + dt.timedelta(minutes=m, seconds=20 * i), 5.0 * (2 * m + i), 10 * (2 * m + i), T0)
            for m in [*range(10), *range(20, 23)] for i in range(2)]
    found = ops.latency_breaches(samples(spark, rows)).orderBy("started_at").collect()
    minute = lambda m: T0 + dt.timedelta(minutes=m)
    assert [(r.started_at, r.ended_at, r.n_minutes) for r in found] == [(minute(1), minute(14), 14), (minute(21), minute(27), 7)]
    assert all(abs(r.peak_latency - 0.5) < 1e-9 for r in found)


@pytest.mark.parametrize("start,of_table", [(start_mean_latency_stream, ops.mean_latency),
                                            (start_moving_latency_stream, ops.moving_latency)])
def test_stream_equals_batch_across_restart(spark, tmp_path, start, of_table):
    src, out, ck = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ck")
    rows = []
    for i in range(80):  # samples every 15 s over 20 minutes, two series
        ts = T0 + dt.timedelta(seconds=15 * i)
        rows.append((2 * i, "ns", "svc", "a", ts, 0.01 * i, 10 * i, ts + dt.timedelta(seconds=1)))
        rows.append((2 * i + 1, "ns", "svc", "b", ts, 0.02 * i, 5 * i, ts + dt.timedelta(seconds=2)))
    late = (999, "ns", "svc", "a", T0 + dt.timedelta(seconds=20), 100.0, 100000, T0 + dt.timedelta(minutes=30))
    tick_ts = T0 + dt.timedelta(days=1)
    tick = (1000, "ns", "svc", "tick", tick_ts, 0.0, 0, tick_ts + dt.timedelta(days=1))
    chunks = [rows[:140], rows[140:] + [late], [tick]]
    schema = samples(spark, rows[:1]).schema

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", True).parquet(str(src)))
        start(stream, out, ck, available_now=True).awaitTermination()

    samples(spark, chunks[0]).coalesce(1).write.parquet(str(src / "c0"))
    run()
    first = spark.read.parquet(out).count()
    for i, c in enumerate(chunks[1:], 1):
        samples(spark, c).coalesce(1).write.parquet(str(src / f"c{i}"))
    run()
    got = spark_rows(spark.read.parquet(out))
    batch = of_table(samples(spark, rows))
    assert 0 < first < len(got)
    assert_same_rows(got, spark_rows(batch))

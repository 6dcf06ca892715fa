import datetime as dt

import pytest

from comparison import assert_same_rows, duck_rows, spark_rows
from corvid.operators import logs as ops
from corvid.plans import logs as plans

# All log lines in this file are made up for the tests.
PREFIX = "shop7.test - - [09/Feb/2031:14:30:05 +0100] "


def parse(spark, rests, strict=False, prefix=PREFIX):
    df = spark.createDataFrame([(i, prefix + r) for i, r in enumerate(rests)], "line_id bigint, line string")
    return {r.line_id: r for r in ops.parse_lines(df, strict).collect()}


@pytest.mark.parametrize("rest,strict_too,endpoint,protocol,size", [
    ('"POST /cart/add HTTP/2" 201 77', True, "/cart/add", "HTTP/2", 77),
    ('"HEAD /ping" 204 -', True, "/ping", "", 0),
    ('"GET /report final draft HTTP/1.1" 200 5120', False, "/report", "HTTP/1.1", 5120),
])
def test_request_shapes(spark, rest, strict_too, endpoint, protocol, size):
    tolerant, strict = parse(spark, [rest])[0], parse(spark, [rest], strict=True)[0]
    assert (tolerant.is_valid, strict.is_valid) == (True, strict_too)
    assert (tolerant.endpoint, tolerant.protocol, tolerant.content_size) == (endpoint, protocol, size)
    assert tolerant.date_time.hour == 14


def test_broken_lines_are_rejected(spark):
    whole = PREFIX + '"GET /cart HTTP/2" 200 31'
    assert parse(spark, [whole], prefix="")[0].is_valid
    broken = [whole.replace("09/Feb", "30/Feb"), whole.replace("Feb", "Fbr"), whole.replace("200", "2x0"),
              whole.replace('"', ""), whole.replace(" 31", " many"), "\t" + whole, whole[:40], ""]
    got = parse(spark, broken, prefix="")
    assert not any(r.is_valid or r.host for r in got.values())


def test_trailing_text_and_offsets(spark):
    got = parse(spark, ['"get /X%20y/?q=1 HTTP/1.1" 200 12 trailing words  \t'],
                prefix="HOST - - [28/Feb/2026:23:59:59 +0530] ")
    r = got[0]
    assert r.is_valid and r.method == "get" and r.endpoint == "/X%20y/?q=1" and r.host == "HOST"
    assert (r.date_time.hour, r.date_time.minute) == (23, 59)


def test_copies_merge_and_reports(spark):
    # made-up lines: one re-shipped copy and one rejected line
    rows = [(1, PREFIX + '"GET /a HTTP/1.0" 404 -'), (1, PREFIX + '"GET /a HTTP/1.0" 404 -'),
            (2, PREFIX + '"GET /b HTTP/1.0" 200 10'), (3, "garbage")]
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    parsed = ops.parse_lines(df)
    rep = ops.parse_report(parsed).first()
    assert (rep.n_read, rep.n_parsed, rep.n_failed) == (3, 2, 1)
    logs = ops.valid_requests(parsed)
    assert ops.not_found_count(logs).first().n == 1
    stats = ops.content_size_stats(logs).first()
    assert (stats.avg_size, stats.min_size, stats.max_size) == (5, 0, 10)
    assert [tuple(r) for r in ops.quarantine(parsed).collect()] == [(3, "garbage")]


def test_frequent_hosts_threshold(spark):
    rows = [(i, f"{'ten' if i < 10 else 'eleven'} - - [01/Aug/1995:00:00:01 -0400] \"GET / HTTP/1.0\" 200 1")
            for i in range(21)]
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    got = ops.frequent_hosts(ops.valid_requests(ops.parse_lines(df))).collect()
    assert [(r.host, r.n) for r in got] == [("eleven", 11)]


@pytest.mark.parametrize("name", ["log_quarantine", "parse_log_strict", "parse_report", "content_size_stats",
                                  "status_share", "frequent_hosts", "top_error_endpoints",
                                  "not_found_endpoints", "hourly_traffic_profile"])
def test_log_queries_match_sql(spark, data_root, name):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        got = spark_rows(getattr(plans, name)(spark, folder))
        assert_same_rows(got, duck_rows(getattr(plans, name.upper() + "_SQL"), folder, ["access_lines"]))


def test_approx_hosts_within_five_percent(spark, sf_small):
    exact = plans.unique_hosts(spark, sf_small).first().n_hosts
    approx = plans.approx_unique_hosts(spark, sf_small).first().n_hosts_estimate
    assert abs(approx - exact) <= 0.05 * exact
    ex = {r.hour: r.n_hosts for r in plans.hourly_unique_hosts(spark, sf_small).collect()}
    for r in plans.approx_hourly_unique_hosts(spark, sf_small).collect():
        assert abs(r.n_hosts_estimate - ex[r.hour]) <= 0.05 * ex[r.hour]


def test_ingest_is_idempotent(spark, sf_tiny, tmp_path):
    raw = plans.access_lines(spark, sf_tiny)
    p, q = str(tmp_path / "req"), str(tmp_path / "quar")
    first = plans.ingest(spark, raw, p, q).first()
    a = spark_rows(spark.read.parquet(p))
    second = plans.ingest(spark, raw, p, q).first()
    assert first == second and a == spark_rows(spark.read.parquet(p))
    assert first.n_parsed == len(a) and first.n_failed == spark.read.parquet(q).count()


def test_quarantine_reasons(spark, sf_small):
    # made-up broken lines, one per rule
    rows = [(1, "   "), (2, "no log line at all"), (3, "h - - [32/Aug/1995:00:00:01 -0400] \"GET / HTTP/1.0\" 200 1"),
            (4, "h - - [01/Aug/1995:00:00:01 -0400] \"GET / HTTP/1.0\" 200 abc"),
            (5, "h - - [01/Aug/1995:00:00:01 -0400] \"GET\" 200 1"),
            (6, "h - - [01/Aug/1995:00:00:01 -0400] \"GET / HTTP/1.0\" 200 1"), (2, "no log line at all")]
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    got = {r.reason: (r.n, r.example_line_id) for r in ops.quarantine_reasons(df).collect()}
    assert got == {"empty": (1, 1), "shape": (1, 2), "date": (1, 3), "size": (1, 4), "request": (1, 5)}
    total = sum(r.n for r in plans.quarantine_reasons(spark, sf_small).collect())
    assert total == plans.parse_report(spark, sf_small).first().n_failed


def test_host_sessions(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        assert_same_rows(spark_rows(plans.host_sessions_job(spark, folder)),
                         duck_rows(plans.HOST_SESSIONS_SQL, folder, ["access_lines"]))
    # Made-up requests: written as 10:00 +0200, 08:30 UTC, 09:00:01 UTC and, from another host, 10:00 -0130.
    times = [("a", "10:00:00 +0200", "/late"), ("a", "08:30:00 +0000", "/x"), ("a", "09:00:01 +0000", "/x"), ("A", "10:00:00 -0130", "/y"),
             ("a", "08:00:00 +0000", "/early")]
    lines = [(9 - i, f'{host} - - [02/Mar/2026:{time}] "GET {page} HTTP/1.0" 200 5') for i, (host, time, page) in enumerate(times)]
    parsed = ops.parse_lines(spark.createDataFrame(lines, "line_id bigint, line string"))
    at = lambda *t: dt.datetime(2026, 3, 2, *t)
    assert sorted(map(tuple, ops.host_sessions(parsed).collect())) == [
        ("A", at(11, 30), at(11, 30), 1, 1, 5, "/y"), ("a", at(8), at(8, 30), 3, 3, 15, "/early"), ("a", at(9, 0, 1), at(9, 0, 1), 1, 1, 5, "/x")]


def test_counting_rejected_lines_parses_each_line_once(spark, capsys):
    lines = spark.range(3).selectExpr("id AS line_id", "concat('made up ', id) AS line")
    ops.quarantine_reasons(lines).explain()
    assert capsys.readouterr().out.count("regexp_replace(") == 1

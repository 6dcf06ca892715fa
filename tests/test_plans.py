"""Physical-plan checks: JVM-only expressions, no cartesian products, pruned scans."""

import pytest

from corvid.plans import logs, metrics, text

LAZY_QUERIES = [
    (text, ["followers_of_the", "normalized_lines", "normalized_word_counts", "token_forms",
            "word_counts_by_book", "bigram_stripes", "bigram_frequencies", "successor_distributions",
            "top_successors", "greatest_tokens", "normalized_word_count_job"]),
    (logs, ["parse_log_strict", "log_quarantine", "parse_report", "content_size_stats", "status_share",
            "frequent_hosts", "top_error_endpoints", "not_found_endpoints", "hourly_traffic_profile",
            "approx_unique_hosts"]),
    (metrics, ["counter_rate", "mean_latency", "service_latency_report"]),
]
CASES = [(mod, name) for mod, names in LAZY_QUERIES for name in names]


def physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_plan_is_jvm_only_and_has_no_cartesian_product(spark, sf_tiny, capsys, mod, name):
    plan = physical_plan(getattr(mod, name)(spark, sf_tiny), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, sf_tiny, capsys):
    plan = physical_plan(logs.unique_hosts(spark, sf_tiny), capsys)
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    plan = physical_plan(metrics.counter_rate(spark, sf_tiny), capsys)
    assert "latency_sum" not in plan.split("ReadSchema:")[1].split("\n")[0]

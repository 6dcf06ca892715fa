from pyspark.sql import functions as F

from corvid.operators.relational import from_values, totals


def test_range_totals(spark):
    r = totals(from_values(spark, range(1, 4001)), "value", F.col("value") % 9 == 4).first()
    assert (r.n, r.total, r.matching_total) == (4000, 4000 * 4001 // 2, sum(range(4, 4001, 9)))


def test_list_values(spark):
    r = totals(from_values(spark, [1, 2, 3], 2), "value").first()
    assert (r.n, r.total, r.matching_total) == (3, 6, 6)
    assert totals(from_values(spark, range(0)), "value").first().matching_total == 0


def test_sql_view(spark):
    from corvid.operators.relational import sql_view

    df = from_values(spark, [3, 1, 2])
    assert [r.value for r in sql_view(df, "vals", "SELECT value FROM vals ORDER BY value").collect()] == [1, 2, 3]
    assert sql_view(df, "vals").count() == 3

from comparison import spark_rows
from corvid.operators import logs as ops
from corvid.plans import logs, metrics
from corvid.streaming.logs import ingest_streams, start_log_ingest

PREFIX = "h{} - - [01/Aug/1995:00:00:01 -0400] "


def test_stream_ingest_survives_restart_and_late_copies(spark, tmp_path):
    # made-up log lines; line 3 is shipped three times across batches, line 5 is broken
    def line(i):
        return (i, "broken" if i == 5 else PREFIX.format(i) + f'"GET /p{i} HTTP/1.0" 200 {i}')

    batches = [[line(i) for i in range(0, 4)], [line(3), line(4), line(5)], [line(6), line(3)]]
    src, parsed, quar, ck = (str(tmp_path / n) for n in ("in", "parsed", "quar", "ck"))

    def run():
        stream = (spark.readStream.schema("line_id bigint, line string")
                  .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(src))
        for q in start_log_ingest(stream, parsed, quar, ck, available_now=True):
            q.awaitTermination()

    spark.createDataFrame(batches[0], "line_id bigint, line string").coalesce(1).write.parquet(f"{src}/b0")
    run()
    assert spark.read.parquet(parsed).count() == 4
    for i, b in enumerate(batches[1:], 1):
        spark.createDataFrame(b, "line_id bigint, line string").coalesce(1).write.parquet(f"{src}/b{i}")
    run()
    run()  # a rerun with nothing new changes nothing
    every = spark.createDataFrame([r for b in batches for r in b], "line_id bigint, line string")
    batch = ops.parse_lines(every)
    assert spark_rows(spark.read.parquet(parsed)) == spark_rows(ops.valid_requests(batch))
    assert spark_rows(spark.read.parquet(quar)) == [(5, "broken")]


def test_stream_over_a_folder_of_part_files(spark, tmp_path):
    # made-up log lines in three part files; a second call finds nothing new
    rows = [(i, PREFIX.format(i) + f'"GET /p{i} HTTP/1.0" 200 {i}') for i in range(30)]
    spark.createDataFrame(rows, "line_id bigint, line string").repartition(3).write.parquet(f"{tmp_path}/access_lines.parquet")
    for _ in range(2):
        assert metrics.log_ingest_stream(spark, str(tmp_path)).count() == 30


def test_stream_over_a_single_file(spark, sf_tiny):
    assert spark_rows(metrics.log_ingest_stream(spark, sf_tiny)) == spark_rows(logs.log_ingest_job(spark, sf_tiny))


def test_stream_parses_each_line_once(spark, capsys):
    lines = spark.range(3).selectExpr("id AS line_id", "concat('made up ', id) AS line")
    for part in ingest_streams(lines):
        part.explain()
        assert capsys.readouterr().out.count("regexp_replace(") == 1

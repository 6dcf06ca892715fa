"""Streaming access-log ingest: parsed table and quarantine kept current as lines arrive.

Each output keeps one row per line id: a streaming de-duplication on ``line_id``
remembers the ids already written (state in the checkpoint folder), so copies that
arrive late or in another batch are dropped, and the file sink's commit log makes a
restarted query resume without losing or repeating rows. Validity depends only on a
line's text, and copies share their text, so both outputs see each line id in exactly
one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from corvid.operators.logs import parse_lines, quarantine, valid_requests


def ingest_streams(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid request rows, rejected lines), each de-duplicated on ``line_id``."""
    parsed = parse_lines(lines.select("line_id", "line"), merge_copies=False)
    return (valid_requests(parsed).dropDuplicates(["line_id"]),
            quarantine(parsed).dropDuplicates(["line_id"]))


def start_log_ingest(lines: DataFrame, parsed_path: str, quarantine_path: str,
                     checkpoint_path: str, available_now: bool = False,
                     processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the two append queries (parsed table, quarantine)."""
    good, bad = ingest_streams(lines)
    queries = []
    for df, path, name in [(good, parsed_path, "requests"), (bad, quarantine_path, "quarantine")]:
        writer = (df.writeStream.outputMode("append").format("parquet")
                  .option("path", path).option("checkpointLocation", f"{checkpoint_path}/{name}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        queries.append(writer.start())
    return queries

"""Streaming mean latency: windows close at the watermark and are appended once.

A sample is late, and discarded, when it reached the store more than ``lateness``
after it was taken. The watermark trails the largest sample time by the same
lateness, so a window is final - and emitted - once no sample that is not late can
still fall into it. Progress and window state live in the checkpoint folder, and the
file sink's commit log keeps restarts from losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvid.operators.metrics import (SERIES, event_time, labelled_samples,
                                      latency_from_windows, moving_latency, window_samples)


def on_time_samples(stream: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Watermark on sample time, then drop late samples. Every sample - late ones too -
    advances event time, while only samples that are not late reach the windows."""
    timed = stream.withColumn("ts", event_time("ts")).withWatermark("ts", lateness)
    return timed.where(F.col("received_at").cast("timestamp") <= F.col("ts") + F.expr(f"INTERVAL {lateness}"))


def mean_latency_updates(stream: DataFrame, window: str = "5 minutes",
                         lateness: str = "10 minutes", target: float = 0.1) -> DataFrame:
    """The streaming plan: watermark on sample time, drop late samples, window, rate."""
    w = window_samples(labelled_samples(on_time_samples(stream, lateness)), window, ["latency_sum", "latency_count"], SERIES)
    return latency_from_windows(w, target, SERIES)


def start_mean_latency_stream(stream: DataFrame, output_path: str, checkpoint_path: str,
                              window: str = "5 minutes", lateness: str = "10 minutes",
                              target: float = 0.1, available_now: bool = False,
                              processing_time: str | None = None) -> StreamingQuery:
    """Start the query appending each closed window once to Parquet at ``output_path``."""
    return _append(mean_latency_updates(stream, window, lateness, target), output_path, checkpoint_path,
                   available_now, processing_time)


def start_moving_latency_stream(stream: DataFrame, output_path: str, checkpoint_path: str,
                                lateness: str = "10 minutes", target: float = 0.1, available_now: bool = False,
                                processing_time: str | None = None) -> StreamingQuery:
    """Start the query appending each minute's moving rates once, when the minute is final. Two
    stateful steps follow each other: states of single minutes, then the windows over them."""
    return _append(moving_latency(on_time_samples(stream, lateness), target), output_path, checkpoint_path,
                   available_now, processing_time)


def _append(rows: DataFrame, output_path: str, checkpoint_path: str, available_now: bool,
            processing_time: str | None) -> StreamingQuery:
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

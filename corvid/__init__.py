"""corvid: text, web-log, regression, density-clustering and metric-rate analytics on Spark.

Every operator is a plain function that takes and returns DataFrames; the heavy work
runs as Spark SQL plans (scans, shuffles, aggregates, windows, joins).

Layout:
  sources/    reading and publishing files (text, tab-separated results, points, sheets)
  functions/  Column expressions (tokenizers, normalisation, log-line parsing, distances)
  operators/  DataFrame -> DataFrame operators for each family
  plans/      end-to-end jobs that start from a folder of Parquet tables
  streaming/  Structured Streaming versions of the log ingest and latency reports
"""

__version__ = "0.1.0"

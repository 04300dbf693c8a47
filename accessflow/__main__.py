"""Command-line jobs: ``python -m accessflow <job> ...`` or ``spark-submit`` of this module.

  ingest      load raw log files (or a lines table) into the access log and quarantine
  rollup      exact percentiles of one stored hour, upserted into the rollup table
  wordcount   per-2-second-batch word counts of a Kafka topic list, kept in a words table
  stream-ingest  load a Kafka topic of log lines into the access log as a stream
  compact     fold the per-micro-batch sub-partitions of closed days of a streamed log
  substrings  count the lines of text files that contain each of some substrings
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from accessflow import session


def _ingest(spark: SparkSession, args) -> None:
    from accessflow.plans import ingest
    from accessflow.sources import files

    if args.lines_table:
        lines = spark.read.parquet(args.lines_table).select("file_name", "line_no", "value")
    else:
        lines = files.text_file_lines(spark, args.logs, base=args.base)
    ingest.load_lines(spark, lines, args.table, args.quarantine, suffix=args.suffix)


def _rollup(spark: SparkSession, args) -> None:
    from accessflow.operators import latency
    from accessflow.plans import storage
    from accessflow.schemas import ACCESS_LOG, BUCKET, MONTH, PERCENTILE_KEY, RESPONSE_TIME_PERCENTILE

    hour = tuple(int(x) for x in args.hour.split(","))
    log = storage.read(spark, args.table, ACCESS_LOG).where(storage.partition_filter([hour], BUCKET))
    row = latency.hourly_percentiles(log, args.label)
    storage.upsert(spark, row, args.rollup, RESPONSE_TIME_PERCENTILE, PERCENTILE_KEY, MONTH)


def _wordcount(spark: SparkSession, args) -> None:
    from accessflow.sources import messages
    from accessflow.streaming import jobs

    records = messages.kafka_stream(spark, args.bootstrap_servers, args.topics, args.starting_offsets)
    trigger = {"processingTime": args.trigger}
    jobs.start_batch_word_counts(records, args.words, args.checkpoint, trigger).awaitTermination()


def _stream_ingest(spark: SparkSession, args) -> None:
    from accessflow.sources import messages
    from accessflow.streaming import jobs

    records = messages.kafka_stream(spark, args.bootstrap_servers, args.topic, args.starting_offsets)
    trigger = {"processingTime": args.trigger}
    query = jobs.start_access_log_ingest(records, args.table, args.quarantine, args.checkpoint, trigger, args.topic)
    query.awaitTermination()


def _compact(spark: SparkSession, args) -> None:
    from accessflow.streaming import jobs

    days = [tuple(int(x) for x in day.split("-")) for day in args.days]
    jobs.compact_days(spark, args.table, days)


def _substrings(spark: SparkSession, args) -> None:
    from accessflow.operators import text

    lines = spark.read.text(args.text).select(F.lit("").alias("file_name"), F.col("value"))
    text.substring_line_counts(lines, args.needles).show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="accessflow")
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("ingest", help="load raw gateway log lines")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--logs", help="path or glob of raw log files")
    source.add_argument("--lines-table", help="Parquet table of (file_name, line_no, value)")
    p.add_argument("--base", help="folder the file names are relative to")
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--suffix", choices=["identity", "random"], default="identity")

    p = jobs.add_parser("rollup", help="percentiles of one hour into the rollup table")
    p.add_argument("--table", required=True, help="hour-partitioned access log")
    p.add_argument("--hour", required=True, help="year,month,day,hour")
    p.add_argument("--label", default="GET")
    p.add_argument("--rollup", required=True)

    p = jobs.add_parser("wordcount", help="streaming word counts of a topic list")
    p.add_argument("--bootstrap-servers", required=True)
    p.add_argument("--topics", default="accesslog")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--words", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="2 seconds")

    p = jobs.add_parser("stream-ingest", help="load a topic of log lines as a stream")
    p.add_argument("--bootstrap-servers", required=True)
    p.add_argument("--topic", default="accesslog")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="2 seconds")

    p = jobs.add_parser("compact", help="fold closed days of a streamed access log")
    p.add_argument("--table", required=True)
    p.add_argument("--days", nargs="+", required=True, help="YYYY-MM-DD ...")

    p = jobs.add_parser("substrings", help="lines containing each substring")
    p.add_argument("--text", required=True)
    p.add_argument("--needles", nargs="+", default=["a", "b"])

    args = parser.parse_args(argv)
    spark = session.configure(SparkSession.builder.appName(f"accessflow-{args.job}").getOrCreate())
    run = {
        "ingest": _ingest,
        "rollup": _rollup,
        "wordcount": _wordcount,
        "stream-ingest": _stream_ingest,
        "compact": _compact,
        "substrings": _substrings,
    }
    run[args.job](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])

"""Streaming jobs run over a stored table of topic records, to completion.

Each job streams ``<folder>/messages.parquet`` through the file source (standing in for
the broker), processes everything available, stops, and returns the table it wrote.
Checkpoints and outputs live in a fresh run folder under the shared checkpoint folder;
rerunning a job on the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from accessflow import session
from accessflow.plans import storage
from accessflow.schemas import ACCESS_LOG, MESSAGES, STREAM_REJECTS, USER_AGENT_HOURLY
from accessflow.operators import agents
from accessflow.sources import messages
from accessflow.streaming import jobs

AVAILABLE_NOW = {"availableNow": True}
SUBSCRIBED_TOPICS = "accesslog,alerts,accesslog"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return messages.table_stream(session.configure(spark), folder)


def _run(query: StreamingQuery) -> None:
    """Wait until a query has read everything there is."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = session.new_run_dir(spark, name)
    return run, f"{run}/checkpoints"


def stream_topic_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the records of a de-duplicated topic list, each exactly once, from the start."""
    run, ckpt = _dirs(spark, "stream_topic_subscription")
    records = messages.subscribe(_records(spark, folder), SUBSCRIBED_TOPICS)
    _run(
        jobs.start_subscription(
            records, f"{run}/records", f"{ckpt}/records", AVAILABLE_NOW
        )
    )
    return spark.read.schema(MESSAGES).parquet(f"{run}/records").select(*MESSAGES.fieldNames())


def _batch_words(spark: SparkSession, folder: str, name: str) -> DataFrame:
    run, ckpt = _dirs(spark, name)
    records = messages.subscribe(_records(spark, folder), jobs.ACCESS_TOPIC)
    _run(
        jobs.start_batch_word_counts(
            records, f"{run}/words", f"{ckpt}/words", AVAILABLE_NOW
        )
    )
    return jobs.batch_word_counts(spark, f"{run}/words")


def stream_batch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the ``accesslog`` topic per 2-second batch of append time."""
    return _batch_words(spark, folder, "stream_batch_word_counts")


def stream_latest_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's count in the latest 2-second batch that contained it."""
    return jobs.latest_word_counts(_batch_words(spark, folder, "stream_latest_word_counts"))


def stream_total_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's count over the whole ``accesslog`` stream (running totals)."""
    run, ckpt = _dirs(spark, "stream_total_word_counts")
    records = messages.subscribe(_records(spark, folder), jobs.ACCESS_TOPIC)
    _run(
        jobs.start_total_word_counts(
            records, f"{run}/totals", f"{ckpt}/totals", AVAILABLE_NOW
        )
    )
    return jobs.total_word_counts(spark, f"{run}/totals")


def stream_topic_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts per topic over all topics."""
    run, ckpt = _dirs(spark, "stream_topic_word_counts")
    _run(
        jobs.start_topic_word_counts(
            _records(spark, folder), f"{run}/words", f"{ckpt}/words", AVAILABLE_NOW
        )
    )
    return jobs.topic_word_counts(spark, f"{run}/words")


def stream_windowed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the ``feedback`` topic per one-minute window of append time."""
    run, ckpt = _dirs(spark, "stream_windowed_word_counts")
    records = messages.subscribe(_records(spark, folder), jobs.FEEDBACK_TOPIC)
    _run(
        jobs.start_windowed_word_counts(
            records, f"{run}/words", f"{ckpt}/words", AVAILABLE_NOW
        )
    )
    return jobs.windowed_word_counts(spark, f"{run}/words")


def stream_batch_substring_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 2-second batch of all topics: messages, and those containing ``a`` and ``b``."""
    run, ckpt = _dirs(spark, "stream_batch_substring_counts")
    _run(
        jobs.start_batch_substring_counts(
            _records(spark, folder), f"{run}/counts", f"{ckpt}/counts", AVAILABLE_NOW
        )
    )
    return jobs.batch_substring_counts(spark, f"{run}/counts")


def _ingest(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    run, ckpt = _dirs(spark, name)
    table, quarantine = f"{run}/access_log", f"{run}/rejects"
    _run(
        jobs.start_access_log_ingest(
            _records(spark, folder), table, quarantine, f"{ckpt}/ingest", AVAILABLE_NOW
        )
    )
    return table, quarantine


def stream_access_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``accesslog`` topic into the hour-partitioned access log as a stream."""
    table, _ = _ingest(spark, folder, "stream_access_log_ingest")
    return storage.read(spark, table, jobs.STREAM_ACCESS_LOG).select(*ACCESS_LOG.fieldNames())


def stream_access_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``accesslog`` topic as a stream, then fold every loaded day's
    per-micro-batch sub-partitions into one per hour; the rows stay the same."""
    table, _ = _ingest(spark, folder, "stream_access_log_compaction")
    stored = storage.read(spark, table, jobs.STREAM_ACCESS_LOG)
    days = storage.touched_partitions(stored, ["year", "month", "day"])
    jobs.compact_days(spark, table, days)
    return storage.read(spark, table, jobs.STREAM_ACCESS_LOG).select(*ACCESS_LOG.fieldNames())


def stream_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the streaming load: records that cannot be loaded, with reasons."""
    _, quarantine = _ingest(spark, folder, "stream_log_rejects")
    return storage.read(spark, quarantine, jobs.STREAM_QUARANTINE).select(*STREAM_REJECTS.fieldNames())


def stream_hourly_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running requests per hour bucket over the loaded stream; late records count in
    their own hour."""
    run, ckpt = _dirs(spark, "stream_hourly_request_counts")
    _run(
        jobs.start_hourly_request_counts(
            _records(spark, folder), f"{run}/counts", f"{ckpt}/counts", AVAILABLE_NOW
        )
    )
    return storage.read(spark, f"{run}/counts", jobs.HOURLY_COUNTS)


def _percentiles(spark: SparkSession, folder: str, name: str) -> DataFrame:
    run, ckpt = _dirs(spark, name)
    records = _records(spark, folder)
    _run(
        jobs.start_hourly_latency_percentiles(
            records, f"{run}/latency_counts", f"{run}/percentiles", f"{ckpt}/hist", AVAILABLE_NOW
        )
    )
    return storage.read(spark, f"{run}/percentiles", jobs.HOURLY_PERCENTILES)


def stream_hourly_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact hourly latency percentiles maintained over the loaded stream."""
    return _percentiles(spark, folder, "stream_hourly_latency_percentiles")


def stream_approx_hourly_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Within any rank error bound: the histogram state gives exact values."""
    return _percentiles(spark, folder, "stream_approx_hourly_percentiles")


def stream_user_agent_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Running hourly browser-family maps over the loaded stream, upserted per hour."""
    run, ckpt = _dirs(spark, "stream_user_agent_hourly")
    _run(
        jobs.start_user_agent_hourly(
            _records(spark, folder), f"{run}/user_agents", f"{ckpt}/ua", AVAILABLE_NOW
        )
    )
    return agents.map_entries(storage.read(spark, f"{run}/user_agents", USER_AGENT_HOURLY))


def stream_late_window_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute request counts by request time; records more than 30 minutes behind
    the newest time seen are dropped as late."""
    run, ckpt = _dirs(spark, "stream_late_window_request_counts")
    _run(
        jobs.start_late_window_request_counts(
            _records(spark, folder), f"{run}/windows", f"{ckpt}/windows", AVAILABLE_NOW
        )
    )
    windows = storage.read(spark, f"{run}/windows", jobs.WINDOW_COUNTS)
    return windows.select("window_start", "window_end", "requests")


def stream_error_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Paths with more than 5 percent server errors in ten minutes, told once the window
    is 30 minutes past."""
    run, ckpt = _dirs(spark, "stream_error_rate_alerts")
    _run(jobs.start_error_rate_alerts(_records(spark, folder), run, f"{ckpt}/alerts", AVAILABLE_NOW))
    return jobs.error_rate_alerts(spark, run)


def stream_read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far every topic partition has been read, and how many offsets never came."""
    run, ckpt = _dirs(spark, "stream_read_progress")
    _run(jobs.start_read_progress(_records(spark, folder), f"{run}/progress", f"{ckpt}/progress", AVAILABLE_NOW))
    return jobs.read_progress(spark, f"{run}/progress")


def stream_resend_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The ``accesslog`` records without the copies that producers appended within a minute."""
    run, ckpt = _dirs(spark, "stream_resend_dedup")
    _run(jobs.start_resend_dedup(_records(spark, folder), run, f"{ckpt}/resends", AVAILABLE_NOW))
    return jobs.records_sent_once(spark, run)


def stream_alert_context(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, errors and the worst path of the five minutes before each alert."""
    run, ckpt = _dirs(spark, "stream_alert_context")
    _run(jobs.start_alert_context(_records(spark, folder), run, f"{ckpt}/context", AVAILABLE_NOW))
    return jobs.alert_context(spark, run)


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every known user's visits, kept while log lines arrive in any order."""
    run, ckpt = _dirs(spark, "stream_user_sessions")
    _run(jobs.start_user_visits(_records(spark, folder), f"{run}/visits", f"{ckpt}/visits", AVAILABLE_NOW))
    return jobs.user_visits(spark, f"{run}/visits")

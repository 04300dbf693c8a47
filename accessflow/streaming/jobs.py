"""Streaming jobs.  Each ``start_*`` function wires a records stream to its sink and
returns the running query; ``trigger`` defaults to the original 2-second interval.

Records have the columns topic, partition, offset, timestamp, key, value (text).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from accessflow.functions.agents import FAMILY_RULES
from accessflow.functions.tokens import space_tokens
from accessflow.operators import agents, alerts, visits
from accessflow.operators import ingest as ingest_ops
from accessflow.operators import latency, resends
from accessflow.plans import storage
from accessflow.schemas import (
    ACCESS_LOG,
    BUCKET,
    MESSAGES,
    MONTH,
    PERCENTILE_COLUMNS,
    STREAM_REJECTS,
    USER_AGENT_HOURLY,
)
from accessflow.streaming.carried import Carried
from accessflow.streaming.sinks import (
    BATCH_COLUMN,
    counts_sink,
    load_number,
    stored_by_batch,
    summed_counts,
    upsert_sink,
)

DAY = ["year", "month", "day"]
BATCH_INTERVAL = "2 seconds"
"""Length of one batch of the word count: the original job's micro-batch interval."""
DEFAULT_TRIGGER = {"processingTime": BATCH_INTERVAL}
ACCESS_TOPIC = "accesslog"
"""Topic that carries gateway log lines."""
FEEDBACK_TOPIC = "feedback"
"""Topic of free-text feedback messages."""
RECORD_IDENTITY = ("record_topic", "partition", "offset")
"""Columns that identify a record (its topic renamed apart from the log's own topic)."""

WORDS = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
"""Per-batch word counts (the words table), stored by the micro-batch that counted them."""
TOPIC_WORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
TOTAL_WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
WINDOW_WORDS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
SUBSTRINGS = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("with_a", T.LongType()),
        T.StructField("with_b", T.LongType()),
    ]
)
HOURLY_COUNTS = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in BUCKET] + [T.StructField("requests", T.LongType())]
)
LATENCY_COUNTS = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in BUCKET]
    + [T.StructField("latency", T.IntegerType()), T.StructField("c", T.LongType())]
)
HOURLY_PERCENTILES = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in BUCKET]
    + [T.StructField(c, T.IntegerType()) for c in PERCENTILE_COLUMNS]
)


def _start(frame: DataFrame, checkpoint: str, sink, trigger: dict | None, mode: str = "update") -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    return writer.foreachBatch(lambda batch, number: sink(batch, load_number(batch, checkpoint, number))).start()


def batch_start(ts: F.Column) -> F.Column:
    return F.window(ts, BATCH_INTERVAL).start


# ---- records ------------------------------------------------------------------------


def start_subscription(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Copy the subscribed records to a Parquet table, each exactly once (file sink)."""
    writer = records.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).partitionBy("topic").start(path)


# ---- words ---------------------------------------------------------------------------


def words_of(records: DataFrame, *keep: str) -> DataFrame:
    """One row per token of each non-null value."""
    return records.where(F.col("value").isNotNull()).select(
        *keep, F.explode(space_tokens(F.col("value"))).alias("word")
    )


def _count_words(*keys: str | F.Column) -> Callable[[DataFrame], DataFrame]:
    return lambda words: words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def start_batch_word_counts(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per 2-second batch of append time, each word's count in that batch only."""
    count = _count_words(batch_start(F.col("timestamp")).alias("batch_start"))
    return _start(words_of(records, "timestamp"), checkpoint, counts_sink(path, WORDS, count), trigger)


def batch_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """The words table: each (batch, word) with its count in that batch."""
    return summed_counts(spark, path, WORDS, ["batch_start", "word"])


def latest_word_counts(batch_counts: DataFrame) -> DataFrame:
    """Each word's count in the latest batch that contained it."""
    return batch_counts.groupBy("word").agg(
        F.max_by("count", "batch_start").alias("count"), F.max("batch_start").alias("batch_start")
    )


def start_total_word_counts(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Words over all batches, stored per batch and added up by ``total_word_counts``."""
    return _start(words_of(records), checkpoint, counts_sink(path, TOTAL_WORDS, _count_words()), trigger)


def total_word_counts(spark: SparkSession, path: str) -> DataFrame:
    return summed_counts(spark, path, TOTAL_WORDS, ["word"])


def start_topic_word_counts(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Words per topic over all batches, stored like ``start_total_word_counts``."""
    return _start(words_of(records, "topic"), checkpoint, counts_sink(path, TOPIC_WORDS, _count_words("topic")), trigger)


def topic_word_counts(spark: SparkSession, path: str) -> DataFrame:
    return summed_counts(spark, path, TOPIC_WORDS, ["topic", "word"])


def start_windowed_word_counts(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, window: str = "1 minute"
) -> StreamingQuery:
    """Word counts per tumbling window of append time."""
    count = _count_words(F.window("timestamp", window).start.alias("window_start"))
    return _start(words_of(records, "timestamp"), checkpoint, counts_sink(path, WINDOW_WORDS, count), trigger)


def windowed_word_counts(spark: SparkSession, path: str) -> DataFrame:
    return summed_counts(spark, path, WINDOW_WORDS, ["window_start", "word"])


def start_batch_substring_counts(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    needles: Sequence[str] = ("a", "b"),
) -> StreamingQuery:
    a, b = needles

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy(batch_start(F.col("timestamp")).alias("batch_start")).agg(
            F.count("value").alias("messages"),
            F.count_if(F.col("value").contains(a)).alias("with_a"),
            F.count_if(F.col("value").contains(b)).alias("with_b"),
        )

    return _start(records.select("timestamp", "value"), checkpoint, counts_sink(path, SUBSTRINGS, count), trigger)


def batch_substring_counts(spark: SparkSession, path: str) -> DataFrame:
    return summed_counts(spark, path, SUBSTRINGS, ["batch_start"])


# ---- progress ------------------------------------------------------------------------


PROGRESS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("last_timestamp", T.TimestampType()),
    ]
)
"""What one batch read of each topic partition."""


def start_read_progress(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Record which offsets every batch has read, once the batch is complete."""

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy("topic", "partition").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"), F.max_by("timestamp", "offset").alias("last_timestamp"),
        )

    read = records.select("topic", "partition", "offset", "timestamp")
    return _start(read, checkpoint, counts_sink(path, PROGRESS, count), trigger)


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """Per topic and partition: the span of offsets read, and how many in it never came."""
    span = F.max("last_offset") - F.min("first_offset") + 1
    return storage.read(spark, path, PROGRESS).groupBy("topic", "partition").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("records").alias("records"), (span - F.sum("records")).alias("missing"),
        F.max_by("last_timestamp", "last_offset").alias("last_timestamp"),
    )


# ---- access log ----------------------------------------------------------------------


def decoded_records(records: DataFrame, topic: str = ACCESS_TOPIC, *keep: str) -> DataFrame:
    """Decode the non-null values of ``topic`` as log lines; the record's topic,
    partition and offset make the trace key, so a replay yields the same keys."""
    lines = records.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        F.col("topic").alias("record_topic"), "partition", "offset", "value", *keep
    )
    return ingest_ops.decode(lines, identity=RECORD_IDENTITY)


def loaded_records(records: DataFrame, topic: str = ACCESS_TOPIC) -> DataFrame:
    return ingest_ops.accepted(decoded_records(records, topic))


LOAD_BATCH = "load_batch"
STREAM_ACCESS_LOG = T.StructType(ACCESS_LOG.fields + [T.StructField(LOAD_BATCH, T.LongType())])
"""The streamed access log: the stored columns, partitioned by hour bucket and, under
each hour, by the micro-batch that loaded the rows."""
STREAM_QUARANTINE = T.StructType(STREAM_REJECTS.fields + [T.StructField(LOAD_BATCH, T.LongType())])


def start_access_log_ingest(
    records: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    topic: str = ACCESS_TOPIC,
) -> StreamingQuery:
    """Load log lines from the topic into the hour-partitioned access log; rejects go
    to the quarantine with their record coordinates and reason.

    Each micro-batch writes its rows under ``load_batch=<id>`` inside each hour it
    touches, replacing only those partitions: a batch costs its own size however big
    the hour has grown, and a replayed batch rewrites exactly what it wrote before.
    The trace key comes from (topic, partition, offset), so it is stable on replay."""
    decoded = decoded_records(records, topic)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stamp = F.lit(int(batch_id)).cast("bigint").alias(LOAD_BATCH)
            rows = ingest_ops.accepted(kept).select("*", stamp)
            storage.overwrite_partitions(rows, table, BUCKET + [LOAD_BATCH])
            rejects = kept.where(F.col("reason").isNotNull()).select(
                F.col("record_topic").alias("topic"), "partition", "offset", "value", "reason", stamp
            )
            storage.overwrite_partitions(rejects, quarantine, [LOAD_BATCH])
        finally:
            kept.unpersist()

    storage.create_if_absent(records.sparkSession, table, STREAM_ACCESS_LOG, BUCKET + [LOAD_BATCH])
    storage.create_if_absent(records.sparkSession, quarantine, STREAM_QUARANTINE, [LOAD_BATCH])
    return _start(decoded, checkpoint, write, trigger, mode="append")


COMPACTED = -1
"""``load_batch`` value of rows folded together by ``compact_days``."""


def compact_days(spark: SparkSession, table: str, days: Sequence[tuple[int, int, int]]) -> None:
    """Fold the per-micro-batch sub-partitions of the chosen days of a streamed access
    log into one sub-partition per hour (``load_batch = -1``), keeping every row once.

    Run it for days the stream no longer writes to (older than the latest batch plus the
    lateness you accept): a replayed batch writes only under its own batch id.  Each
    day's rows are checkpointed, cutting them loose from the files they replace, then
    rewritten with one INSERT OVERWRITE of that day."""
    stored = storage.read(spark, table, STREAM_ACCESS_LOG)
    for day in days:
        rows = stored.where(storage.partition_filter([day], ["year", "month", "day"]))
        folded = rows.withColumn(LOAD_BATCH, F.lit(COMPACTED).cast("bigint")).checkpoint(eager=True)
        storage.overwrite_under_prefix(spark, folded, table, STREAM_ACCESS_LOG, BUCKET + [LOAD_BATCH], day)


def start_hourly_request_counts(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running requests per hour bucket; late records count in their own hour."""
    counts = loaded_records(records).groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("requests"))
    return _start(counts, checkpoint, upsert_sink(path, HOURLY_COUNTS, BUCKET, MONTH), trigger)


def start_hourly_latency_percentiles(
    records: DataFrame,
    counts_path: str,
    percentiles_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Exact hourly percentiles, maintained incrementally.

    The state store keeps a running count per (hour, latency).  Each batch upserts the
    updated counts into a day-partitioned histogram table, then recomputes the
    percentiles of only the hours it touched (reading just their days) and upserts those
    rows into the month-partitioned percentile table.  A batch's cost is bounded by the
    histograms of the days it touched, not by the history."""
    hist = loaded_records(records).groupBy(*BUCKET, "latency").agg(F.count(F.lit(1)).alias("c"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            storage.upsert(spark, updated, counts_path, LATENCY_COUNTS, BUCKET + ["latency"], DAY)
            hours = storage.touched_partitions(updated, BUCKET)
            if not hours:
                return
            days = sorted({h[:3] for h in hours})
            touched = storage.read(spark, counts_path, LATENCY_COUNTS).where(
                storage.partition_filter(days, DAY) & storage.partition_filter(hours, BUCKET)
            )
            rows = latency.lower_percentiles_from_counts(touched, BUCKET)
            storage.upsert(spark, rows, percentiles_path, HOURLY_PERCENTILES, BUCKET, MONTH)
        finally:
            updated.unpersist()

    storage.create_if_absent(records.sparkSession, percentiles_path, HOURLY_PERCENTILES, MONTH)
    return _start(hist, checkpoint, write, trigger)


def start_user_agent_hourly(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    rules=FAMILY_RULES,
) -> StreamingQuery:
    """Running hourly family counts; each updated hour's whole map is upserted into
    the hourly user agent table."""
    totals = agents.family_totals(loaded_records(records), BUCKET, rules)
    names = ["All"] + [name for name, _ in rules]

    def shape(df: DataFrame) -> DataFrame:
        entries = F.filter(
            F.array(*[F.struct(F.lit(n).alias("family"), F.col(n).alias("requests")) for n in names]),
            lambda e: (e["family"] == F.lit("All")) | (e["requests"] > 0),
        )
        return df.select(*BUCKET, F.map_from_entries(entries).alias("userAgentRanks"))

    sink = upsert_sink(path, USER_AGENT_HOURLY, BUCKET, MONTH, shape)
    return _start(totals, checkpoint, sink, trigger)


WINDOW_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)
"""Request counts by window, stored by the window's day."""


def start_late_window_request_counts(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    window: str = "10 minutes",
    watermark: str = "30 minutes",
) -> StreamingQuery:
    """Event-time request counts per window of the request time.

    Each batch rewrites the windows that it changed, so the newest windows are there
    too.  The watermark trails the latest request time seen by ``watermark``; a record
    whose window ended before the watermark of the previous batch is dropped as late."""
    rows = loaded_records(records).where(F.col("time").isNotNull())
    counts = (
        rows.withWatermark("time", watermark)
        .groupBy(F.window("time", window))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "requests",
            F.to_date("window.start").alias("day"),
        )
    )
    sink = upsert_sink(path, WINDOW_COUNTS, ["window_start"], ["day"])
    storage.create_if_absent(records.sparkSession, path, WINDOW_COUNTS, ["day"])
    return _start(counts, checkpoint, sink, trigger, mode="update")


# ---- alerts --------------------------------------------------------------------------


PATH_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("requests", T.LongType()),
        T.StructField("errors", T.LongType()),
    ]
)
ALERTS = T.StructType(PATH_COUNTS.fields + [T.StructField("share", T.DoubleType())])
CLOCK = T.StructType([T.StructField("appended", T.LongType())])
"""The latest append time so far, in microseconds."""


def start_error_rate_alerts(
    records: DataFrame,
    run_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    threshold: float = 0.05,
    delay_minutes: int = 30,
    window_minutes: int = 10,
    topic: str = ACCESS_TOPIC,
) -> StreamingQuery:
    """Paths whose share of server errors exceeds the threshold, per window of request time.

    A window closes when a record is appended ``delay_minutes`` after its end; later
    requests of that window are left out.  From batch to batch only the counts of open windows
    are carried, so a batch's cost does not depend on how long the stream has run.  Each batch
    stores its alerts in a partition of its own: a replay writes the same again.  ``run_dir``
    belongs to this stream alone, and records must come in the order of appending."""
    told, open_windows, clock = f"{run_dir}/alerts", Carried(f"{run_dir}/open", PATH_COUNTS), Carried(f"{run_dir}/clock", CLOCK)
    length, delay = (m * 60_000_000 for m in (window_minutes, delay_minutes))
    due = F.unix_micros("window_start") + length + delay

    def count(batch: DataFrame) -> DataFrame:
        rows = decoded_records(batch, topic, "timestamp").where("marked and reason is null and time is not null")
        rows = rows.withColumn("window_start", F.window("time", f"{window_minutes} minutes").start)
        return rows.where(F.unix_micros("timestamp") < due).select(
            "window_start", "path", F.lit(1).cast("long").alias("requests"),
            F.col("status").between(500, 599).cast("long").alias("errors"),
        )

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        latest = clock.read(spark, number).unionByName(batch.select(F.unix_micros("timestamp").alias("appended")))
        now = latest.agg(F.max("appended").alias("appended")).first()[0] or 0
        counted = count(batch).unionByName(open_windows.read(spark, number)).groupBy("window_start", "path").agg(
            F.sum("requests").alias("requests"), F.sum("errors").alias("errors")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            share = F.col("errors") / F.col("requests")
            closed = counted.where(due <= now).withColumn("share", share).where(share > threshold)
            counts_sink(told, ALERTS, lambda _: closed)(batch, number)
            open_windows.write(counted.where(due > now), number)
            clock.write(spark.createDataFrame([(now,)], CLOCK), number)
        finally:
            counted.unpersist()

    storage.create_if_absent(records.sparkSession, told, stored_by_batch(ALERTS), [BATCH_COLUMN])
    return _start(records.where(F.col("topic") == topic), checkpoint, write, trigger)


def error_rate_alerts(spark: SparkSession, run_dir: str) -> DataFrame:
    return storage.read(spark, f"{run_dir}/alerts", ALERTS)


# ---- re-sent records -----------------------------------------------------------------


def start_resend_dedup(
    records: DataFrame,
    run_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    span_seconds: int = 60,
    topic: str = ACCESS_TOPIC,
) -> StreamingQuery:
    """Pass each record of the topic on once, without the copies that producers append when they
    try again.

    What is carried from batch to batch is the last ``span_seconds`` of each partition, so a copy is
    found in whichever batch it comes.  Records without a value are left out.  ``run_dir`` belongs to this
    stream alone, and a partition's records must come in the order of appending."""
    passed, recent = f"{run_dir}/records", Carried(f"{run_dir}/recent", MESSAGES)

    def write(batch: DataFrame, number: int) -> None:
        earlier = recent.read(batch.sparkSession, number)
        counts_sink(passed, MESSAGES, lambda rows: resends.without_resends(rows, earlier, span_seconds))(batch, number)
        recent.write(resends.last_sent(batch, earlier, span_seconds), number)

    storage.create_if_absent(records.sparkSession, passed, stored_by_batch(MESSAGES), [BATCH_COLUMN])
    return _start(records.where((F.col("topic") == topic) & F.col("value").isNotNull()), checkpoint, write, trigger)


def records_sent_once(spark: SparkSession, run_dir: str) -> DataFrame:
    return storage.read(spark, f"{run_dir}/records", MESSAGES)


# ---- requests before an alert --------------------------------------------------------


ALERT_TOPIC = "alerts"
ALERT_CONTEXT = T.StructType(
    [f for f in MESSAGES if f.name in alerts.ALERT]
    + [T.StructField("requests", T.LongType()), T.StructField("errors", T.LongType()), T.StructField("worst_path", T.StringType())]
)
RECENT_REQUESTS = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("appended", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("requests", T.LongType()),
        T.StructField("errors", T.LongType()),
    ]
)
TOPIC_CLOCK = T.StructType([T.StructField("topic", T.StringType()), T.StructField("appended", T.LongType())])


def start_alert_context(
    records: DataFrame,
    run_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    span_minutes: int = 5,
    wait_minutes: int = 30,
) -> StreamingQuery:
    """Tell for each alert what the gateway did in the ``span_minutes`` before it.

    An alert is answered once both topics have come ``wait_minutes`` past it.  Carried from batch to
    batch are the alerts that still wait and the requests that they or later alerts can ask for.
    ``run_dir`` belongs to this stream alone, and each topic's records must come in the order of appending."""
    answers, waiting = f"{run_dir}/answers", Carried(f"{run_dir}/waiting", T.StructType([f for f in MESSAGES if f.name in alerts.ALERT]))
    recent, clock = Carried(f"{run_dir}/recent", RECENT_REQUESTS), Carried(f"{run_dir}/clock", TOPIC_CLOCK)
    span, wait = (m * 60_000_000 for m in (span_minutes, wait_minutes))
    raised = F.unix_micros("timestamp")

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        seen = clock.read(spark, number).unionByName(batch.select("topic", raised.alias("appended")))
        now = {r.topic: r.appended for r in seen.groupBy("topic").agg(F.max("appended").alias("appended")).collect()}
        past = min(now.get(ACCESS_TOPIC, 0), now.get(ALERT_TOPIC, 0)) - wait
        asked = batch.where((F.col("topic") == ALERT_TOPIC) & F.col("value").isNotNull()).select(*alerts.ALERT)
        asked = asked.unionByName(waiting.read(spark, number)).persist(StorageLevel.MEMORY_AND_DISK)
        loaded = decoded_records(batch, ACCESS_TOPIC, "timestamp").where("marked and reason is null and time is not null").select(
            "time", F.col("timestamp").alias("appended"), "path", F.lit(1).cast("long").alias("requests"),
            F.col("status").between(500, 599).cast("long").alias("errors"),
        )
        rows = loaded.unionByName(recent.read(spark, number)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            due = asked.where(raised <= past)
            counts_sink(answers, ALERT_CONTEXT, lambda _: alerts.requests_before(due, rows, span_minutes, wait_minutes))(batch, number)
            oldest = asked.where(raised > past).agg(F.min(raised)).first()[0]
            needed = min(x for x in (oldest, now.get(ALERT_TOPIC, 0)) if x is not None) - span
            recent.write(rows.where(F.unix_micros("time") >= needed), number)
            waiting.write(asked.where(raised > past), number)
            clock.write(spark.createDataFrame(list(now.items()), TOPIC_CLOCK), number)
        finally:
            asked.unpersist()
            rows.unpersist()

    storage.create_if_absent(records.sparkSession, answers, stored_by_batch(ALERT_CONTEXT), [BATCH_COLUMN])
    return _start(records.where(F.col("topic").isin(ACCESS_TOPIC, ALERT_TOPIC)), checkpoint, write, trigger)


def alert_context(spark: SparkSession, run_dir: str) -> DataFrame:
    return storage.read(spark, f"{run_dir}/answers", ALERT_CONTEXT)


# ---- visits --------------------------------------------------------------------------


_PATH_AT = T.StructType(
    [T.StructField("at", T.LongType()), T.StructField("none", T.BooleanType()), T.StructField("path", T.StringType())]
)
VISIT_SLOTS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("user_id", "slot", "first", "last", "requests")]
    + [T.StructField(c, _PATH_AT) for c in ("entry", "exit")]
)
"""Users' requests in short slots of time, stored by the micro-batch that brought them."""


def start_user_visits(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, gap_minutes: int = 30
) -> StreamingQuery:
    """Keep every known user's visits up to date.

    Each batch stores the slots of its own requests; ``user_visits`` merges them.  So a request
    that comes late, however late, lengthens a visit or joins two without rewriting anything,
    and a replayed batch writes its own partition again.  ``fold_counts`` with ``merged_slots`` shortens the table."""
    storage.create_if_absent(records.sparkSession, path, stored_by_batch(VISIT_SLOTS), [BATCH_COLUMN])
    sink = counts_sink(path, VISIT_SLOTS, lambda batch: visits.slots(loaded_records(batch), gap_minutes))
    return _start(records.where(F.col("topic") == ACCESS_TOPIC), checkpoint, sink, trigger)


def user_visits(spark: SparkSession, path: str, gap_minutes: int = 30) -> DataFrame:
    """All visits as of the last finished batch."""
    return visits.visits_of(visits.merged_slots(storage.read(spark, path, VISIT_SLOTS)), gap_minutes)

"""Stream jobs across stops, restarts and a replayed batch, against brute-force counts."""

import collections
import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from accessflow.operators.visits import merged_slots
from accessflow.sources import messages
from accessflow.streaming import jobs, sinks
from tests.conftest import rows_of

AVAILABLE_NOW = {"availableNow": True}
T0 = datetime.datetime(2026, 3, 1, 0, 0, 0)


ARROW_SCHEMA = pa.schema(
    [("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
     ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.string()), ("value", pa.string())]
)


def write_records(folder, name, rows):
    """One Parquet file of records; each new file is dated a second after the last, so
    the file source replays them in writing order."""
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows)) if rows else [[] for _ in ARROW_SCHEMA]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)
    path = f"{folder}/{name}.parquet"
    pq.write_table(table, path)
    existing = [os.stat(os.path.join(folder, n)).st_mtime for n in os.listdir(folder) if n.endswith(".parquet")]
    stamp = max(existing + [1_700_000_000.0]) + 1
    os.utime(path, (stamp, stamp))


def record_files(spark, folder, batches, first_offset=0, prefix="part"):
    """Write each list of (seconds, value) as one Parquet file of accesslog records."""
    offset = first_offset
    for n, batch in enumerate(batches):
        rows = []
        for seconds, value in batch:
            stamp = (T0 + datetime.timedelta(seconds=seconds)).replace(tzinfo=datetime.timezone.utc)
            rows.append(("accesslog", 0, offset, stamp, None, value))
            offset += 1
        write_records(folder, f"{prefix}-{n:03d}", rows)


def stream_of(spark, folder):
    return messages.table_stream(spark, folder, file_glob="*.parquet", max_files_per_trigger=1).where(
        "topic = 'accesslog'"
    )


def expected_counts(batches):
    out = collections.Counter()
    for batch in batches:
        for seconds, value in batch:
            if value is None:
                continue
            start = T0 + datetime.timedelta(seconds=seconds - seconds % 2)
            stripped = value.rstrip(" ")
            tokens = [""] if value == "" else ([] if stripped == "" else stripped.split(" "))
            for token in tokens:
                out[(start, token)] += 1
    return out


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def forget_last_commit(checkpoint):
    """Forget that the last batch was committed: a restart replays it."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


BATCHES = [
    [(0, "red blue red"), (1, " a  b "), (2, None)],
    [(3, "red green"), (4, ""), (5, "  ")],
    [(1, "late red"), (6, "Red\tred")],
]


def test_batch_word_counts_survive_restart_and_replay(spark, scratch):
    source, out, ckpt = f"{scratch}/records", f"{scratch}/words", f"{scratch}/ckpt"
    record_files(spark, source, BATCHES[:2])
    run(jobs.start_batch_word_counts(stream_of(spark, source), out, ckpt, AVAILABLE_NOW))

    record_files(spark, source, BATCHES[2:], first_offset=100, prefix="late")
    run(jobs.start_batch_word_counts(stream_of(spark, source), out, ckpt, AVAILABLE_NOW))

    def table():
        return collections.Counter(
            {(r["batch_start"], r["word"]): r["count"] for r in jobs.batch_word_counts(spark, out).collect()}
        )

    assert table() == expected_counts(BATCHES)

    forget_last_commit(ckpt)
    run(jobs.start_batch_word_counts(stream_of(spark, source), out, ckpt, AVAILABLE_NOW))
    assert table() == expected_counts(BATCHES)


def test_total_word_counts_equal_sum_of_batches(spark, scratch):
    source, out, ckpt = f"{scratch}/records", f"{scratch}/totals", f"{scratch}/ckpt"
    record_files(spark, source, BATCHES)
    run(jobs.start_total_word_counts(stream_of(spark, source), out, ckpt, AVAILABLE_NOW))
    got = {r["word"]: r["count"] for r in jobs.total_word_counts(spark, out).collect()}
    expected = collections.Counter()
    for (_, word), n in expected_counts(BATCHES).items():
        expected[word] += n
    assert got == dict(expected)


def test_latest_word_counts(spark, scratch):
    source, out, ckpt = f"{scratch}/records", f"{scratch}/words", f"{scratch}/ckpt"
    record_files(spark, source, [[(0, "red blue red")], [(2, "red green")]])
    run(jobs.start_batch_word_counts(stream_of(spark, source), out, ckpt, AVAILABLE_NOW))
    latest = {r["word"]: r["count"] for r in jobs.latest_word_counts(jobs.batch_word_counts(spark, out)).collect()}
    assert latest == {"red": 1, "blue": 1, "green": 1}


def test_topic_list_is_deduplicated_and_exact():
    assert messages.topic_list("accesslog,alerts,accesslog") == ["accesslog", "alerts"]
    assert messages.topic_list("a,,A") == ["a", "A"]


LOG_LINE = (
    '{{"type":"webaccess","time":"2026-03-01T0{h}:00:0{s}Z","latency":{lat},"trace_id":null,'
    '"method":"GET","user_agent":"Mozilla/5.0 Chrome/1 Safari/2"}}'
)


def test_stream_ingest_restart_and_replay_add_no_rows(spark, scratch):
    from accessflow.plans import storage
    from accessflow.schemas import ACCESS_LOG

    source, table, quarantine, ckpt = (f"{scratch}/{n}" for n in ("records", "log", "rejects", "ckpt"))
    first = [(0, LOG_LINE.format(h=1, s=1, lat=5)), (1, LOG_LINE.format(h=1, s=1, lat=5)), (2, "webaccess {broken")]
    second = [(3, LOG_LINE.format(h=2, s=3, lat=7)), (4, None), (5, LOG_LINE.format(h=1, s=4, lat='"x"'))]
    record_files(spark, source, [first])

    def start():
        records = stream_of(spark, source)
        run(jobs.start_access_log_ingest(records, table, quarantine, ckpt, AVAILABLE_NOW))

    start()
    record_files(spark, source, [second], first_offset=10, prefix="more")
    start()

    def stored():
        log = storage.read(spark, table, jobs.STREAM_ACCESS_LOG).select(*ACCESS_LOG.fieldNames())
        return sorted(tuple(r) for r in log.collect())

    def rejects():
        rows = storage.read(spark, quarantine, jobs.STREAM_QUARANTINE).select("offset", "reason").collect()
        return sorted(tuple(r) for r in rows)

    rows = stored()
    assert [(r[3], r[8]) for r in rows] == [(1, 5), (1, 5), (2, 7)]
    assert len({r[-1] for r in rows}) == 3
    assert rejects() == [(2, "malformed_json"), (12, "bad_number")]

    forget_last_commit(ckpt)
    start()
    assert stored() == rows
    assert rejects() == [(2, "malformed_json"), (12, "bad_number")]


def timed_line(hhmm: str) -> str:
    return LOG_LINE.replace("0{h}:00:0{s}", hhmm + ":00").format(lat=1)


def test_late_records_are_dropped_and_windows_are_exact(spark, scratch):
    from pyspark.sql import functions as F

    source, out, ckpt = f"{scratch}/records", f"{scratch}/windows", f"{scratch}/ckpt"
    batches = [["10:00", "10:05", "10:12", "10:31", "10:55"], ["11:30"], ["09:00", "11:31"]]
    offset = 0
    for n, batch in enumerate(batches):
        record_files(spark, source, [[(offset + i, timed_line(t)) for i, t in enumerate(batch)]],
                     first_offset=offset, prefix=f"b{n}")
        offset += len(batch)
    run(jobs.start_late_window_request_counts(stream_of(spark, source), out, ckpt, AVAILABLE_NOW))

    got = {r["window_start"].strftime("%H:%M"): r["requests"] for r in spark.read.parquet(out).collect()}
    kept = [t for batch in batches for t in batch if t != "09:00"]
    expected = collections.Counter(f"{t[:3]}{int(t[3:]) // 10 * 10:02d}" for t in kept)
    assert "09:00" not in got
    assert got == dict(expected)
    assert spark.read.parquet(out).where(F.col("window_end") > F.col("window_start")).count() == len(got)


def test_compaction_folds_batches_and_keeps_rows(spark, scratch):
    from accessflow.plans import storage

    source, table, quarantine, ckpt = (f"{scratch}/{n}" for n in ("records", "log", "rejects", "ckpt"))
    batches = [
        [(0, LOG_LINE.format(h=1, s=1, lat=5)), (1, LOG_LINE.format(h=2, s=2, lat=6))],
        [(2, LOG_LINE.format(h=1, s=3, lat=7)), (3, LOG_LINE.format(h=1, s=3, lat=7))],
    ]
    record_files(spark, source, batches)
    run(jobs.start_access_log_ingest(stream_of(spark, source), table, quarantine, ckpt, AVAILABLE_NOW))

    def rows():
        return sorted(tuple(r) for r in storage.read(spark, table, jobs.STREAM_ACCESS_LOG).drop(jobs.LOAD_BATCH).collect())

    before = rows()
    hour_one = f"{table}/year=2026/month=3/day=1/hour=1"
    assert len([d for d in os.listdir(hour_one) if d.startswith("load_batch=")]) == 2
    jobs.compact_days(spark, table, [(2026, 3, 1)])
    assert rows() == before and len(before) == 4
    for hour in ("hour=1", "hour=2"):
        folders = [d for d in os.listdir(f"{table}/year=2026/month=3/day=1/{hour}") if d.startswith("load_batch=")]
        assert folders == ["load_batch=-1"]


def test_folded_counts_survive_a_replay(spark, scratch):
    source, out, ckpt = f"{scratch}/records", f"{scratch}/words", f"{scratch}/ckpt"
    record_files(spark, source, BATCHES)

    def start():
        run(jobs.start_batch_word_counts(stream_of(spark, source), out, ckpt, AVAILABLE_NOW))

    def table():
        return {(r["batch_start"], r["word"]): r["count"] for r in jobs.batch_word_counts(spark, out).collect()}

    start()
    sinks.fold_counts(spark, out, jobs.WORDS, ["batch_start", "word"])
    assert len([d for d in os.listdir(out) if d.startswith("batch_id=")]) == 2
    assert table() == dict(expected_counts(BATCHES))
    forget_last_commit(ckpt)
    start()
    sinks.fold_counts(spark, out, jobs.WORDS, ["batch_start", "word"])
    assert table() == dict(expected_counts(BATCHES))
    assert not os.path.exists(f"{ckpt}/state")


def test_alerts_come_once_when_a_window_closes(spark, scratch):
    source, out, ckpt = (f"{scratch}/{n}" for n in ("records", "alerts", "ckpt"))

    def line(minute, path, status):
        return (f'{{"type":"webaccess","time":"2026-03-01T00:{minute:02d}:00Z","latency":1,"trace_id":null,'
                f'"path":"{path}","status":{status}}}')

    # Seconds of appending and made-up requests; the last one of the first window is too late.
    batches = [
        [(60, line(1, "/a", 500)), (61, line(1, "/b", 200))],
        [(2399, line(2, "/a", 200)), (2400, line(3, "/b", 500))],
        [(2401, line(3, "/b", 500)), (2500, line(41, "/a", 503))],
    ]
    record_files(spark, source, batches)

    def start():
        run(jobs.start_error_rate_alerts(stream_of(spark, source), out, ckpt, AVAILABLE_NOW))
        return [(r["window_start"], r["path"], r["requests"], r["errors"], r["share"]) for r in jobs.error_rate_alerts(spark, out).collect()]

    assert start() == [(T0, "/a", 2, 1, 0.5)]
    forget_last_commit(ckpt)
    assert start() == [(T0, "/a", 2, 1, 0.5)]


def test_resent_records_pass_once_however_the_stream_is_cut(spark, scratch):
    # Made-up appends: a chain of copies 50 seconds apart, one copy too late, and a null value.
    sent = [(0, "a"), (10, "b"), (50, "a"), (70, "b"), (100, "a"), (150, "a"), (211, "a"), (212, None), (220, "B"), (271, "a")]
    expected = [(0, "a"), (10, "b"), (211, "a"), (220, "B")]
    for n, cuts in enumerate([[10], [1] * 10, [3, 4, 3]]):
        source, out, ckpt = (f"{scratch}/{n}/{x}" for x in ("records", "once", "ckpt"))
        rest = iter(sent)
        parts = [[next(rest) for _ in range(size)] for size in cuts]

        def start():
            run(jobs.start_resend_dedup(stream_of(spark, source), out, ckpt, AVAILABLE_NOW))
            rows = jobs.records_sent_once(spark, out).orderBy("offset").collect()
            return [(int((r["timestamp"] - T0).total_seconds()), r["value"]) for r in rows]

        record_files(spark, source, parts[:1])
        start()
        record_files(spark, source, parts[1:], first_offset=cuts[0], prefix="rest")
        assert start() == expected
        forget_last_commit(ckpt)
        assert start() == expected


def test_streams_without_records_give_empty_results(spark, scratch):
    from accessflow.streaming import runs

    os.makedirs(f"{scratch}/none")
    pq.write_table(ARROW_SCHEMA.empty_table(), f"{scratch}/none/messages.parquet")
    for job in (runs.stream_hourly_latency_percentiles, runs.stream_error_rate_alerts, runs.stream_resend_dedup):
        assert job(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize(
    "name, count",
    [
        ("stream_batch_substring_counts", 3),
        ("stream_batch_word_counts", 2),
        ("stream_hourly_request_counts", 2),
        ("stream_latest_word_counts", 2),
        ("stream_read_progress", 2),
        ("stream_topic_word_counts", 4),
        ("stream_total_word_counts", 2),
        ("stream_user_agent_hourly", 2),
        ("stream_windowed_word_counts", 3),
    ],
)
def test_a_table_of_several_files_is_streamed_whole(spark, scratch, name, count):
    from accessflow.streaming import runs

    def record(topic, offset, seconds, value):
        return (topic, 0, offset, (T0 + datetime.timedelta(seconds=seconds)).replace(tzinfo=datetime.timezone.utc), None, value)

    first = [record("accesslog", 0, 0, access_line(0, "/a")), record("feedback", 0, 1, "good")]
    rest = [record("accesslog", 1, 90, access_line(7200, "/b")), record("feedback", 1, 95, "bad good")]
    write_records(f"{scratch}/one", "messages", first + rest)
    write_records(f"{scratch}/several/messages.parquet", "part-0", first)
    write_records(f"{scratch}/several/messages.parquet", "part-1", rest)
    rows = rows_of(getattr(runs, name)(spark, f"{scratch}/several"))
    assert rows.total() == count
    assert rows == rows_of(getattr(runs, name)(spark, f"{scratch}/one"))


def access_line(when, path, status=200, user=0):
    """A made-up request at a number of seconds after the start."""
    stamp = (T0 + datetime.timedelta(seconds=when)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return f'{{"type":"webaccess","time":"{stamp}","latency":1,"path":"{path}","status":{status},"user_id":{user}}}'


def topic_files(folder, batches):
    """One record file for each batch of (topic, append second, value)."""
    numbers = collections.Counter()
    for n, batch in enumerate(batches):
        rows = []
        for topic, seconds, value in batch:
            stamp = (T0 + datetime.timedelta(seconds=seconds)).replace(tzinfo=datetime.timezone.utc)
            rows.append((topic, 0, numbers[topic], stamp, None, value))
            numbers[topic] += 1
        write_records(folder, f"part-{n:03d}", rows)


@pytest.mark.parametrize("size", [1, 4, 20])
def test_alerts_are_answered_once_with_what_came_before(spark, scratch, size):
    appended = [
        ("accesslog", 100, access_line(99, "/old", 500)), ("accesslog", 400, access_line(350, "/a", 500)),
        ("alerts", 450, "disk full"), ("accesslog", 460, access_line(449, "/b", 200)), ("accesslog", 461, access_line(450, "/b", 500)),
        ("accesslog", 2249, access_line(440, "/a", 503)), ("accesslog", 2250, access_line(440, "/a", 503)),
        ("alerts", 2260, "late"), ("accesslog", 2300, access_line(2259, "/c", 200)), ("alerts", 2301, None),
    ]
    source, out, ckpt = (f"{scratch}/{n}" for n in ("records", "context", "ckpt"))
    topic_files(source, [appended[i : i + size] for i in range(0, len(appended), size)])

    def start():
        records = messages.table_stream(spark, source, file_glob="*.parquet", max_files_per_trigger=1)
        run(jobs.start_alert_context(records, out, ckpt, AVAILABLE_NOW))
        return [(r["value"], r["requests"], r["errors"], r["worst_path"]) for r in jobs.alert_context(spark, out).collect()]

    assert start() == [("disk full", 3, 2, "/a")]
    forget_last_commit(ckpt)
    assert start() == [("disk full", 3, 2, "/a")]


def test_a_late_request_joins_two_visits(spark, scratch):
    source, out, ckpt = (f"{scratch}/{n}" for n in ("records", "visits", "ckpt"))
    minute = 60

    def visits():
        run(jobs.start_user_visits(stream_of(spark, source), out, ckpt, AVAILABLE_NOW))
        rows = jobs.user_visits(spark, out).orderBy("session_start").collect()
        return [(int((r["session_start"] - T0).total_seconds()) // minute, r["requests"], r["entry_path"], r["exit_path"]) for r in rows]

    record_files(spark, source, [[(0, access_line(0, "/in", user=7)), (1, access_line(50 * minute, "/out", user=7))]])
    assert visits() == [(0, 1, "/in", "/in"), (50, 1, "/out", "/out")]
    record_files(spark, source, [[(9000, access_line(25 * minute, "/between", user=7))]], first_offset=2, prefix="rest")
    assert visits() == [(0, 3, "/in", "/out")]
    sinks.fold_counts(spark, out, jobs.VISIT_SLOTS, ["user_id", "slot"], merged_slots)
    forget_last_commit(ckpt)
    assert visits() == [(0, 3, "/in", "/out")]

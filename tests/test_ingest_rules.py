"""Decoding rules of single log lines, on hand-made lines.

The lines below are made up for these tests; addresses use documentation ranges."""

import datetime
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accessflow.operators import ingest
from accessflow.schemas import ACCESS_LOG_COLUMNS

BASE = {
    "app_type": "web", "bytes_in": 0, "bytes_out": 10, "host": "h.example.test", "latency": 3,
    "latency_human": "3.1ms", "level": "info", "method": "GET", "msg": "webaccess", "path": "/p",
    "referer": "", "remote_ip": "192.0.2.1", "response_code": 20000, "status": 200,
    "time": "2024-03-01T05:41:05Z", "topic": "t", "trace_id": "abc", "type": "webaccess",
    "uri": "/p?q=1", "user_agent": "Mozilla/5.0 Chrome/1.0 Safari/2.0", "user_id": 1,
}


def line(**changes) -> str:
    record = dict(BASE)
    for key, value in changes.items():
        if value is Ellipsis:
            record.pop(key, None)
        else:
            record[key] = value
    return json.dumps(record)


def decode(spark, values):
    rows = [("f.log", i + 1, v) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    return ingest.decode(lines)


def one(spark, value):
    rows = decode(spark, [value]).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize(
    "text, bucket, instant",
    [
        ("2024-03-01T05:41:05Z", (2024, 3, 1, 5), datetime.datetime(2024, 3, 1, 5, 41, 5)),
        ("2024-03-01T01:30:00+08:00", (2024, 3, 1, 1), datetime.datetime(2024, 2, 29, 17, 30)),
        ("2024-03-01T01:30:00+0800", (2024, 3, 1, 1), datetime.datetime(2024, 2, 29, 17, 30)),
        ("2024-03-01T10:00:00+19:00", (2024, 3, 1, 10), datetime.datetime(2024, 2, 29, 15)),
        ("2024-03-01T10:00:00-2330", (2024, 3, 1, 10), datetime.datetime(2024, 3, 2, 9, 30)),
        ("2024-03-01T10:00:00+24:00", (0, 0, 0, 0), None),
        ("2024-03-01T05:41:05.123456Z", (2024, 3, 1, 5), datetime.datetime(2024, 3, 1, 5, 41, 5, 123000)),
        ("2024-03-01T05:41:05", (2024, 3, 1, 5), datetime.datetime(2024, 3, 1, 5, 41, 5)),
        ("2024-03-01", (2024, 3, 1, 0), datetime.datetime(2024, 3, 1)),
        ("not-a-time", (0, 0, 0, 0), None),
        ("2024-02-30T00:00:00Z", (0, 0, 0, 0), None),
        ("2024-03-01 05:41:05", (0, 0, 0, 0), None),
        ("2024-W09-5", (0, 0, 0, 0), None),
        ("2024-03-01T05:41Z", (0, 0, 0, 0), None),
        ("T05:41:05", (0, 0, 0, 0), None),
        ("2024-03-01T24:00:00Z", (0, 0, 0, 0), None),
        ("2024-03-01T05:41:05+08", (0, 0, 0, 0), None),
    ],
)
def test_time_rules(spark, text, bucket, instant):
    row = one(spark, line(time=text))
    assert row["reason"] is None
    assert (row["year"], row["month"], row["day"], row["hour"]) == bucket
    assert row["time"] == instant


@pytest.mark.parametrize(
    "raw, expected",
    [(0.069, 0), (7.9, 7), (-7.9, -7), ("12", 12), (None, 0), (Ellipsis, 0), (2147483647, 2147483647), (-3, -3)],
)
def test_lenient_latency(spark, raw, expected):
    row = one(spark, line(latency=raw))
    assert row["reason"] is None
    assert row["latency"] == expected


@pytest.mark.parametrize("raw", ["abc", 3000000000, True, {"a": 1}, ""])
def test_bad_numbers_are_rejected(spark, raw):
    assert one(spark, line(latency=raw))["reason"] == "bad_number"


def test_user_id_above_2_53_is_exact(spark):
    row = one(spark, '{"time":"2024-03-01T05:41:05Z","type":"webaccess","user_id":9007199254740993}')
    assert row["reason"] is None and row["user_id"] == 9007199254740993


@pytest.mark.parametrize(
    "value, reason",
    [
        (line()[:-20], "malformed_json"),
        (line() + " trailing", "malformed_json"),
        (line() + " " + line(), "malformed_json"),
        (line() + "," + line(), "malformed_json"),
        (line() + "}", "malformed_json"),
        ("[" + line() + "]", "malformed_json"),
        ("{'time': 'x', 'type': 'webaccess'}", "malformed_json"),
        (line(time=None), "missing_time"),
        (line(time=Ellipsis), "missing_time"),
        (line(time=""), "empty_time"),
        (line(time="", latency="abc"), "empty_time"),
        (line(time=None, latency="abc"), "missing_time"),
    ],
)
def test_reject_reasons_in_order(spark, value, reason):
    assert one(spark, value)["reason"] == reason


def test_nested_values_and_braces_in_strings_stay_valid(spark):
    row = one(spark, line(uri="/a?q={x}", extra={"n": [1, {"m": 2}]}))
    assert row["reason"] is None and row["uri"] == "/a?q={x}"


def test_marker_is_case_sensitive_and_anywhere(spark):
    values = [
        line(type="WebAccess", msg="WebAccess"),
        line(type="x", msg="x", uri="/webaccess?q"),
        '{"healthcheck": true}',
    ]
    decoded = decode(spark, values).collect()
    assert [r["line_no"] for r in decoded] == [2]


def test_unknown_keys_and_input_year_are_ignored(spark):
    row = one(spark, line(year=1999, extra="x"))
    assert row["year"] == 2024 and row["reason"] is None


def test_strings_decode_escapes_and_keep_empty_and_null(spark):
    row = one(spark, line(uri="/a?x=café&y", referer="", app_type=None))
    assert row["uri"] == "/a?x=café&y" and row["referer"] == "" and row["app_type"] is None


def test_trace_keys_are_stable_and_distinct(spark):
    same = line(trace_id=None)
    first = decode(spark, [same, same]).select("trace_id").collect()
    again = decode(spark, [same, same]).select("trace_id").collect()
    keys = [r["trace_id"] for r in first]
    assert keys == [r["trace_id"] for r in again]
    assert len(set(keys)) == 2
    for key in keys:
        prefix, suffix = key.rsplit("_", 1)
        assert prefix == "null" and suffix.lstrip("-").isdigit()


def test_accepted_plus_rejected_equals_marked(spark):
    values = [line(), line(time=""), line()[:-3], line(latency="x"), '{"msg":"other"}']
    decoded = decode(spark, values)
    accepted = ingest.accepted(decoded).count()
    rejected = ingest.rejected(decoded).count()
    assert accepted + rejected == 4
    assert ingest.accepted(decoded).columns == ACCESS_LOG_COLUMNS


def test_parse_fields_keep_any_time_but_need_numbers(spark):
    values = [line(time=None), line(time=""), line(time=None, latency="abc"), line(latency="abc"), line()]
    rows = ingest.parse_fields(decode(spark, values)).collect()
    assert sorted(r["line_no"] for r in rows) == [1, 2, 5]
    assert {r["line_no"]: r["time_text"] for r in rows} == {1: None, 2: "", 5: "2024-03-01T05:41:05Z"}


def expected_latency(raw):
    """The number rules restated in plain Python: (value, rejected)."""
    from decimal import Decimal, InvalidOperation

    if raw is None:
        return 0, False
    if isinstance(raw, bool) or not isinstance(raw, (int, float, str)):
        return None, True
    try:
        number = Decimal(raw.strip()) if isinstance(raw, str) else Decimal(repr(raw) if isinstance(raw, float) else raw)
    except InvalidOperation:
        return None, True
    if not number.is_finite():
        return None, True
    whole = int(number)
    if not -(2**31) <= whole < 2**31:
        return None, True
    return whole, False


NUMBER_TEXT = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33),
    st.floats(min_value=-3e9, max_value=3e9, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.decimals(min_value=-3000000000, max_value=3000000000, places=3, allow_nan=False).map(str),
    st.sampled_from(["abc", "", "1e3", "-0", "0.0", "12 ", "--1", "1,5", "0x10", None]),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=25))
def test_lenient_numbers_match_plain_rules(spark, raws):
    rows = decode(spark, [line(latency=r) for r in raws]).orderBy("line_no").collect()
    for raw, row in zip(raws, rows):
        value, rejected = expected_latency(raw)
        if rejected:
            assert row["reason"] == "bad_number", raw
        else:
            assert row["reason"] is None and row["latency"] == value, raw


def expected_time(text):
    """The time rules restated with Python's datetime: (bucket, instant)."""
    import re

    zero = ((0, 0, 0, 0), None)
    pattern = r"(\d{4})-(\d{2})-(\d{2})(T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|([+-])(\d{2}):?(\d{2}))?)?"
    match = re.fullmatch(pattern, text)
    if not match:
        return zero
    y, mo, d = int(match.group(1)), int(match.group(2)), int(match.group(3))
    h, mi, s = (int(match.group(i)) if match.group(i) else 0 for i in (5, 6, 7))
    try:
        local = datetime.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return zero
    millis = int((match.group(9) or "")[:3].ljust(3, "0"))
    offset = 0
    if match.group(11):
        offset = (int(match.group(12)) * 60 + int(match.group(13))) * (1 if match.group(11) == "+" else -1)
    instant = local + datetime.timedelta(milliseconds=millis) - datetime.timedelta(minutes=offset)
    return (y, mo, d, h), instant


ZONES = st.sampled_from(["", "Z", "+08:00", "-05:30", "+0800", "-0130", "+14:00", "+08", "z", " Z"])
TIMES = st.builds(
    lambda y, mo, d, h, mi, s, frac, zone, sep: (
        f"{y:04d}-{mo:02d}-{d:02d}"
        + ("" if sep is None else f"{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}")
    ),
    st.integers(1971, 2099), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", ".5", ".123456", ".1234567891", "."]),
    ZONES, st.sampled_from(["T", " ", "t", None]),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(TIMES, min_size=1, max_size=30))
def test_time_rules_match_python(spark, texts):
    rows = decode(spark, [line(time=t) for t in texts]).orderBy("line_no").collect()
    for text, row in zip(texts, rows):
        bucket, instant = expected_time(text)
        assert (row["year"], row["month"], row["day"], row["hour"]) == bucket, text
        assert row["time"] == instant, text


def test_values_that_only_look_right(spark):
    # Made-up lines: not-a-number, a time with a final newline, a numeric time, an exact id.
    values = [
        '{"type":"webaccess","time":"2026-03-01T05:41:05Z","x":NaN}',
        '{"type":"webaccess","time":"2026-03-01T05:41:05Z\\n"}',
        '{"type":"webaccess","time":20260301}',
        '{"type":"webaccess","time":"2026-03-01T05:41:05Z","user_id":9007199254740993.0}',
    ]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string")
    decoded = ingest.decode(lines)
    rows = {r["line_no"]: r for r in decoded.collect()}
    assert rows[0]["reason"] == "malformed_json"
    assert rows[1]["year"] == 0 and rows[1]["time"] is None
    assert rows[3]["user_id"] == 9007199254740993
    assert sorted(r["line_no"] for r in ingest.time_buckets(decoded).collect()) == [1, 3]


def test_the_empty_token_is_a_distinct_word(spark):
    from accessflow.operators import text

    assert text.approx_distinct_words(spark.createDataFrame([("",), ("a b",)], "value string")).first()[0] == 3


def test_time_must_be_the_lines_own_string(spark):
    # Made-up lines: the time beside a nested one, numeric, boolean, nested, and with an escaped key.
    values = [
        '{"type":"webaccess","time":20260301,"x":{"time":"a"}}',
        '{"type":"webaccess","\\u0074ime":"2026-03-01T05:41:05Z"}',
        '{"type":"webaccess","time":true}',
        '{"type":"webaccess","time":{"a":1}}',
        '{"type":"webaccess","x":{"time":1},"time":"true"}',
    ]
    rows = ingest.time_buckets(decode(spark, values)).collect()
    assert sorted((r["line_no"], r["time_text"]) for r in rows) == [(2, "2026-03-01T05:41:05Z"), (5, "true")]

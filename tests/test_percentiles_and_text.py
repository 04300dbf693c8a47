"""Exact lower percentiles and the space-token rules."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from accessflow.functions.tokens import space_tokens
from accessflow.operators import latency, text
from accessflow.schemas import PERCENTILE_COLUMNS, STANDARD_LEVELS

BUCKET_ROW = "year int, month int, day int, hour int, method string, latency int"


def hour_of(spark, latencies, method="GET"):
    return spark.createDataFrame([(2017, 6, 21, 5, method, v) for v in latencies], BUCKET_ROW)


def percentiles(spark, latencies):
    row = latency.hourly_percentiles(hour_of(spark, latencies)).collect()[0]
    return [row[c] for c in PERCENTILE_COLUMNS]


def test_sample_hour_all_methods(spark):
    assert percentiles(spark, [0, 0, 0, 0, 1, 1, 1, 1, 1, 9]) == [9, 1, 1, 1, 1, 1, 1, 0, 0, 0]


def test_small_groups(spark):
    assert percentiles(spark, [1, 1, 1, 1, 9]) == [9, 1, 1, 1, 1, 1, 1, 1, 1, 1]
    assert percentiles(spark, [10, 20]) == [20] + [10] * 9
    assert percentiles(spark, [7]) == [7] * 10


def test_one_to_thousand(spark):
    assert percentiles(spark, list(range(1, 1001))) == [1000, 999, 995, 990, 950, 750, 500, 250, 50, 10]


def test_method_is_a_label_not_a_filter(spark):
    df = hour_of(spark, [5, 6]).unionByName(hour_of(spark, [100], method="POST"))
    row = latency.hourly_percentiles(df, "GET").collect()[0]
    assert row["method"] == "GET" and row["perc100"] == 100


def test_custom_level_multiplies_first(spark):
    values = list(range(1001))
    level = next(n / 10 for n in range(1, 1000) if math.floor(n / 10 * 1000 / 100) != math.floor(n / 10 / 100 * 1000))
    rows = latency.custom_level_percentiles(hour_of(spark, values), [level]).collect()
    assert rows[0]["latency"] == math.floor(level * 1000 / 100)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=50), min_size=1, max_size=60))
def test_percentiles_equal_sorted_list_indexing(spark, values):
    ordered = sorted(values)
    expected = [ordered[math.floor(p * (len(values) - 1) / 100.0)] for p in STANDARD_LEVELS]
    assert percentiles(spark, values) == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=9), min_size=1, max_size=40))
def test_sorted_positions_are_a_sorted_permutation(spark, values):
    rows = latency.sorted_positions(hour_of(spark, values), chunk=3).collect()
    got = sorted((r["position"], r["latency"]) for r in rows)
    assert got == list(enumerate(sorted(values)))


TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a\tb", ["a\tb"]),
    ("x\r", ["x\r"]),
]


def test_space_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "v string")
    got = [r[0] for r in df.select(space_tokens(df["v"])).collect()]
    assert got == [tokens for _, tokens in TOKEN_CASES]


def test_substring_counts_count_lines_not_occurrences(spark):
    lines = spark.createDataFrame(
        [("f", 1, "banana"), ("f", 2, "cat"), ("f", 3, "AB"), ("f", 4, ""), ("g", 1, "ａb")],
        "file_name string, line_no bigint, value string",
    )
    row = text.substring_line_counts(lines).collect()[0]
    assert (row["lines"], row["lines_with_a"], row["lines_with_b"]) == (5, 2, 2)


def test_word_counts_keep_case_and_empty_token(spark):
    lines = spark.createDataFrame([("f", 1, "Order order  x")], "file_name string, line_no bigint, value string")
    got = {r["word"]: r["count"] for r in text.word_counts(lines).collect()}
    assert got == {"Order": 1, "order": 1, "": 1, "x": 1}


def test_positions_within_split_hot_group(spark):
    from pyspark.sql import functions as F

    from accessflow.operators.positions import positions_within

    rows = [("hot", i * 7 % 1001, f"t{i:05d}") for i in range(3000)] + [("cold", i, f"c{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "g string, v int, t string").repartition(12)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        out = positions_within(df, ["g"], [F.col("v").desc(), F.col("t")]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    got = {(r["g"], r["v"], r["t"]): r["position"] for r in out}
    expected = {}
    for g in ("hot", "cold"):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        expected.update({r: i for i, r in enumerate(ordered)})
    assert got == expected


def test_positions_without_broadcast_match(spark):
    from pyspark.sql import functions as F

    from accessflow.operators.positions import positions_within

    rows = [("g", i % 13, f"t{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, v int, t string")
    order = [F.col("v").desc(), F.col("t")]
    broadcast = sorted(tuple(r) for r in positions_within(df, ["g"], order).collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(tuple(r) for r in positions_within(df, ["g"], order).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert shuffled == broadcast

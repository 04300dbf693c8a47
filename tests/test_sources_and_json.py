"""Raw text files as numbered lines, and the JSON rendering of stored rows."""

import json
import random
import re

from pyspark.sql import functions as F

from accessflow.operators import traffic
from accessflow.schemas import ACCESS_LOG, ACCESS_LOG_COLUMNS
from accessflow.sources import files, tables
from tests.conftest import odd_folder


def test_text_file_lines_numbers_every_line(spark, scratch):
    folder = f"{scratch}/logs/2026-03-01"
    import os

    os.makedirs(folder)
    with open(f"{folder}/00.log", "w", encoding="utf-8", newline="") as handle:
        handle.write("first\nsecond\r\n\nlast")
    with open(f"{folder}/01.log", "w", encoding="utf-8", newline="") as handle:
        handle.write("only\n")
    lines = files.text_file_lines(spark, f"{scratch}/logs/*/*.log", base=f"{scratch}/logs")
    got = sorted((r["file_name"], r["line_no"], r["value"]) for r in lines.collect())
    assert got == [
        ("2026-03-01/00.log", 1, "first"),
        ("2026-03-01/00.log", 2, "second\r"),
        ("2026-03-01/00.log", 3, ""),
        ("2026-03-01/00.log", 4, "last"),
        ("2026-03-01/01.log", 1, "only"),
    ]


def test_json_rows_round_trip(spark, data_dir):
    log = tables.read_table(spark, odd_folder(data_dir), "access_log")
    rendered = traffic.to_json_rows(log)
    parsed = rendered.select(
        F.from_json("json", ACCESS_LOG, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSX"}).alias("r")
    ).select("r.*")
    assert sorted(map(tuple, parsed.collect()), key=repr) == sorted(map(tuple, log.collect()), key=repr)
    sample = json.loads(rendered.where(F.col("json").contains('"app_type":null')).first()["json"])
    assert set(sample) == set(ACCESS_LOG_COLUMNS) and sample["app_type"] is None


def test_text_file_lines_across_many_splits(spark, scratch):
    import os

    folder = f"{scratch}/big"
    os.makedirs(folder)
    expected = []
    for f in range(3):
        lines = [f"file {f} line {i} " + "x" * (i % 17) for i in range(1, 4001)]
        with open(f"{folder}/{f}.log", "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(lines) + "\n")
        expected += [(f"{f}.log", i + 1, v) for i, v in enumerate(lines)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = files.text_file_lines(spark, f"{folder}/*.log", base=folder)
        assert lines.rdd.getNumPartitions() > 3
        got = sorted((r["file_name"], r["line_no"], r["value"]) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == sorted(expected)


def expected_key_values(file_name, line_no, text):
    """Top-level keys and values of a line that is exactly one JSON object, by Python's
    parser: numbers keep their written text, repeated keys keep the last value."""
    keep = str
    try:
        parsed = json.loads(text, parse_int=keep, parse_float=keep, parse_constant=keep,
                            object_pairs_hook=lambda pairs: dict(pairs))
    except ValueError:
        return []
    if not isinstance(parsed, dict):
        return []
    rows = []
    for key, value in parsed.items():
        if value is None:
            text_value = None
        elif isinstance(value, bool):
            text_value = "true" if value else "false"
        elif isinstance(value, str):
            text_value = value
        else:
            text_value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        rows.append((file_name, line_no, key, text_value))
    return rows

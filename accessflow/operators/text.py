"""Line and word statistics over plain text.

Substring counts are one pass with ``count_if`` per needle; word counts explode the
token array and aggregate with map-side partial counts, so frequent words (and the
empty token) are pre-reduced in every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessflow.functions.tokens import space_tokens

NEEDLES = ("a", "b")
"""The two substrings the original line counter looked for."""


def _needle_aggs(value: str, needles: Sequence[str], prefix: str) -> list[F.Column]:
    return [F.count_if(F.col(value).contains(n)).alias(f"{prefix}{n}") for n in needles]


def substring_line_counts(lines: DataFrame, needles: Sequence[str] = NEEDLES, value: str = "value") -> DataFrame:
    """One row: total lines and, per needle, lines containing it (literal, case-sensitive)."""
    return lines.agg(F.count(F.lit(1)).alias("lines"), *_needle_aggs(value, needles, "lines_with_"))


def file_substring_line_counts(lines: DataFrame, needles: Sequence[str] = NEEDLES) -> DataFrame:
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), *_needle_aggs("value", needles, "lines_with_")
    )


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: file_name, line_no, zero-based position, token."""
    return lines.select(
        "file_name", "line_no", F.posexplode(space_tokens(F.col("value"))).alias("position", "token")
    )


def word_counts(texts: DataFrame, value: str = "value", group: Sequence[str] = ()) -> DataFrame:
    words = texts.select(*group, F.explode(space_tokens(F.col(value))).alias("word"))
    return words.groupBy(*group, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties by word in code-point order.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k plus a final merge, so
    only ``k`` rows per task travel; the rank window then runs over those ``k`` rows."""
    counts = word_counts(lines)
    best = counts.orderBy(F.desc("count"), F.col("word")).limit(k)
    order = Window.orderBy(F.desc("count"), F.col("word"))
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "word", "count")


def approx_distinct_words(lines: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct tokens estimated with an HLL sketch (lg_k = 16: about 0.4 % error).

    The sketch skips empty strings, so it is fed hashes: the empty token is a word."""
    words = lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
    return words.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("word"), lg_k)), F.lit(0))
        .cast("bigint")
        .alias("words")
    )

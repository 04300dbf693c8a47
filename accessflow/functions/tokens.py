"""Space-separated tokens with the empty-token rules of Java's ``String.split(" ")``.

An empty text gives one empty token, a text of only spaces gives none, otherwise
trailing spaces are dropped and leading or doubled spaces give empty tokens.  Only the
space character separates; tabs, carriage returns, case and Unicode are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(text: Column) -> Column:
    """array<string> of tokens; null text gives null (no tokens)."""
    stripped = F.rtrim(text, F.lit(" "))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )

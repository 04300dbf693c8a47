"""Joins against a lookup table that must be computed once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from accessflow import session


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join ``rows`` with ``lookup`` on ``keys``.

    The lookup is written to the shared folder first, so it is computed once and survives
    lost executors.  Spark then knows its size in bytes and picks the join."""
    return rows.join(session.materialized(lookup, "lookup"), list(keys))

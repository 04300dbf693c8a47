"""Browser families from raw user-agent strings.

Families are tested in order and the first rule that matches wins.  Chrome's agent
string also names Safari, so Chrome is tested first.  ``All`` is reserved for the
total of every request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL = "All"

FAMILY_RULES: tuple[tuple[str, str], ...] = (
    ("Chrome", "Chrome/"),
    ("Safari", "Safari/"),
)
"""(family, substring that identifies it), in priority order."""


def check_rules(rules: Sequence[tuple[str, str]]) -> None:
    names = [name for name, _ in rules]
    if ALL in names:
        raise ValueError(f"family name {ALL!r} is reserved for the total")
    if len(set(names)) != len(names) or any(not n for n in names):
        raise ValueError("family names must be distinct and non-empty")


def browser_family(agent: Column, rules: Sequence[tuple[str, str]] = FAMILY_RULES) -> Column:
    """The first family whose substring occurs in the agent (case-sensitive), else null."""
    check_rules(rules)
    expr = None
    for name, needle in rules:
        cond = agent.contains(needle)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr

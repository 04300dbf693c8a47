"""Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are the leaves of one hash tree for each group (a source, say), ordered by id; the
groups' roots are the leaves of a top tree.  Whoever holds the root can check a single row
with the digests beside its way up, without the rest of the data.

Only every second level of a tree is stored.  A proof needs the levels between as well: they
are computed again from the stored level below, for one aligned subtree at a time, and
are gone once the siblings are read off.  A subtree has ``FANOUT ** 2`` nodes whatever the size
of its group, so a group that holds a third of all rows is as many subtrees, not one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.operators.positions import positions_within

FANOUT = 16
"""Consecutive nodes under one parent."""
SUBTREE = FANOUT * FANOUT
"""Nodes of a stored level under one node of the next stored level."""


@dataclass(frozen=True)
class Manifest:
    """Stored levels, from the leaves up.  Every tree ends in one node of the last level."""

    groups: list[DataFrame]
    """Trees of rows: ``tree``, ``position``, ``nodes`` (of this tree and level), ``digest``."""
    top: list[DataFrame]
    """The tree over the groups' roots; ``member`` of its leaves is the group's ``tree``."""

    def root(self) -> str | None:
        """The digest that vouches for all rows; None if there are none."""
        row = self.top[-1].first()
        return row and row["digest"]


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each with its length in bytes, nulls marked ``-``."""
    text = [v.cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*sized), 256)


def write_manifest(leaves: DataFrame, folder: str) -> Manifest:
    """Store the hash trees over ``leaves`` in ``folder``, which must not exist yet.

    ``leaves`` has ``id``, ``source`` (the group) and ``digest``; further columns are kept with the
    stored leaves.  Leaves ascend by id, null ids first, equal ids by digest.  A null source is a
    group of its own and comes first; the others follow bytewise."""
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("0"))
    groups = _write_levels(leaves.withColumn("tree", tree), [F.col("id").asc_nulls_first(), F.col("digest")], f"{folder}/groups")
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    return Manifest(groups, _write_levels(roots, [F.col("member")], f"{folder}/top"))


def _write_levels(leaves: DataFrame, order: list[Column], folder: str) -> list[DataFrame]:
    spark = leaves.sparkSession
    placed = positions_within(leaves, ["tree"], order)
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("nodes"))
    level, levels = placed.join(sizes, "tree"), []
    while True:
        path = f"{folder}/level-{2 * len(levels)}"
        level.write.parquet(path)
        levels.append(spark.read.schema(level.schema).parquet(path))
        if levels[-1].where("nodes > 1").isEmpty():
            return levels
        level = _subtrees(levels[-1]).select(
            "tree", F.col("subtree").alias("position"), F.ceil(F.col("nodes") / SUBTREE).alias("nodes"),
            _parents(F.col("above"), F.ceil(F.col("nodes") / FANOUT))[0].alias("digest"),
        )


def _subtrees(level: DataFrame) -> DataFrame:
    """One row for each aligned subtree of a stored level: its nodes in order (``members``), their
    digests and those of the level ``above``, which is not stored."""
    nodes = F.struct("position", *(c for c in level.columns if c not in ("tree", "position", "nodes")))
    rows = level.groupBy("tree", F.floor(F.col("position") / SUBTREE).alias("subtree")).agg(
        F.first("nodes").alias("nodes"), F.array_sort(F.collect_list(nodes)).alias("members")
    )
    rows = rows.withColumn("digests", F.transform("members", lambda m: m["digest"]))
    return rows.withColumn("above", _parents(F.col("digests"), F.col("nodes")))


def _parents(digests: Column, nodes: Column) -> Column:
    """Digests one level up; a tree's only node is its root and stays."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FANOUT).cast("int"))
    hashed = F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(digests, run * FANOUT + 1, FANOUT), ""), 256))
    return F.when(nodes > 1, hashed).otherwise(digests)


def _step(digests: Column, at: Column, nodes: Column) -> Column:
    """What stands left and right of a node under its parent, as part of a path; nothing for
    a tree's only node."""
    place = at % FANOUT
    left, right = F.slice(digests, at - place + 1, place), F.slice(digests, at + 2, FANOUT - 1 - place)
    step = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
    return F.when(nodes > 1, F.array(step)).otherwise(F.array().cast("array<struct<left:string,right:string>>"))


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of trees with their ``path`` to the root.  ``tops`` has ``tree``, the ``path`` from
    that tree's top on, and columns that all its leaves get."""
    found = tops.withColumn("position", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        upper = found.select("tree", F.col("position").alias("subtree"), *(c for c in tops.columns if c != "tree"))
        one_up = F.ceil(F.col("nodes") / FANOUT)
        steps = lambda at: F.concat(
            _step(F.col("digests"), at, F.col("nodes")), _step(F.col("above"), F.floor(at / FANOUT).cast("int"), one_up)
        )
        nodes = _subtrees(level).select(
            "tree", "subtree", F.transform("members", lambda m, at: F.struct(m.alias("node"), steps(at).alias("steps"))).alias("members")
        )
        kept = [c for c in tops.columns if c not in ("tree", "path")]
        # Spark would first filter by the size of what inline() expands, and compute all steps for that.
        found = nodes.join(upper, ["tree", "subtree"]).select("tree", "path", *kept, F.inline_outer("members")).select(
            "tree", "node.*", F.concat("steps", "path").alias("path"), *kept
        )
    return found if len(levels) > 1 else found.join(levels[0].drop("position", "nodes"), "tree")


def proofs(manifest: Manifest) -> DataFrame:
    """Every stored leaf with its ``subroot`` (its group's root), the ``root`` and its ``path``: for
    each level the siblings' digests, joined, to the ``left`` and ``right`` of the way up."""
    start = manifest.top[-1].select(
        "tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("digest").alias("root")
    )
    subroots = _paths(manifest.top, start).select(
        F.col("member").alias("tree"), "path", F.col("digest").alias("subroot"), "root"
    )
    return _paths(manifest.groups, subroots).drop("tree", "position")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path; the manifest's root if, and only
    if, the row is the one that was listed."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's level up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)

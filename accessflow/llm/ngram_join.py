"""Join documents whose sets of word n-grams are nearly the same.

Two similar sets must share several of their rarest n-grams, their prefixes.  How rare an
n-gram is comes from exact document counts over the whole corpus, in classes of doubling
frequency.  An n-gram of a rare class is indexed by itself.  For frequent classes a single
n-gram says little, so prefixes are one longer and the index holds pairs of them; similar
sets then share a rare n-gram or a pair of frequent ones.  N-grams of one document only
are not indexed at all, which leaves little but true near copies.

Documents with equal sets are one node.  Within an index entry, members are compared with
a few pivots first, and only members that are still in different components are compared
further, so a large group of near copies costs about one comparison each, and no link
between components is missed.  Where an n-gram stands in a set's order bounds the size of
the sets it can lead to; members out of each other's reach are never compared, so variants
just under the threshold cost nothing either."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accessflow import session
from accessflow.llm.components import smallest_reachable
from accessflow.llm.exchange import LISTS, Bucketed, Cells, Scratch, answer_lists, joined_answers, key_lists, owners
from accessflow.llm.hashing import blocks, mix, span_hashes

FREQUENT_CLASS = 10
"""N-grams of more than 2**FREQUENT_CLASS documents are indexed in pairs."""
PIVOT_GROWTH = 4
"""Each round compares this many times more pivots of the entries not settled yet."""
SPARE_BITS = 16
"""Bits of an n-gram's hash left out when documents are counted.  N-grams that share the
others are counted together, which can only put both in a more frequent class."""
NO_ID = np.iinfo(np.int64).max

SETS = "id long, text_hash long, size long, node long, label long, grams array<long>, keys array<long>, reaches array<long>"


def ngram_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct n-gram hashes of every text; a text with fewer words is one
    n-gram, and one without words has none."""
    for block in blocks(column, lower=True):
        first, hashes = block.windows(words)
        cuts = np.searchsorted(first, block.bounds)
        short = span_hashes(block.words, block.bounds[:-1], block.bounds[1:])
        for i, n in enumerate(np.diff(block.bounds)):
            if n >= words:
                yield block.first + i, np.unique(hashes[cuts[i] : cuts[i + 1]])
            else:
                yield block.first + i, short[i : i + 1] if n else np.zeros(0, np.uint64)


def _node(grams: np.ndarray) -> np.uint64:
    """A hash of the set."""
    return mix(np.array([mix(grams).sum(dtype=np.uint64)]) + np.uint64(len(grams)))[0]


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].fill_null(NO_ID).to_numpy()


def _least(slots: np.ndarray, ids: np.ndarray) -> np.ndarray:
    low = np.full(int(slots.max(initial=-1)) + 1, NO_ID)
    np.minimum.at(low, slots, ids)
    return low


def _nodes(table: pa.Table, words: int) -> tuple[np.ndarray, list[np.ndarray]]:
    sets = [grams for _, grams in ngram_sets(table["text"], words)]
    return np.array([_node(g) for g in sets], np.uint64), sets


def _send_nodes(words: int, n_owners: int):
    def send(table: pa.Table) -> pa.Table:
        keys, slots = np.unique(_nodes(table, words)[0], return_inverse=True)
        return key_lists(table["cell"][0].as_py(), keys, _least(slots, _ids(table)), n_owners)

    return send


def _representatives(table: pa.Table, answers: pa.Table, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest id of its node, and whether the row stands for it."""
    _, first, slots = np.unique(nodes, return_index=True, return_inverse=True)
    labels = joined_answers(answers, "<i8")[slots]
    ids = _ids(table)
    mine = np.flatnonzero(ids == labels)
    _, one = np.unique(slots[mine], return_index=True)
    stands = np.zeros(len(ids), bool)
    stands[mine[one]] = True
    return labels, stands


def _counted(sets: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """The n-grams of some rows as they are counted, one after the other."""
    return np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in rows)]) & ~np.uint64((1 << SPARE_BITS) - 1)


def _send_grams(words: int, n_owners: int):
    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        nodes, sets = _nodes(table, words)
        _, stands = _representatives(table, answers, nodes)
        grams = np.sort(_counted(sets, np.flatnonzero(stands)))
        heads = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
        counts = np.diff(heads, append=len(grams)).astype("<u4")
        return key_lists(table["cell"][0].as_py(), grams[heads], counts, n_owners, SPARE_BITS)

    return send


def _frequency_class(slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """0 for one document, 1 for two, 2 for up to four, 3 for up to eight, ..."""
    return np.ceil(np.log2(np.bincount(slots, counts))).astype(np.uint8)


def index_keys(grams: np.ndarray, classes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of a set whose n-grams have the given frequency classes, and for each
    the size of the largest set that it can lead to.

    If an n-gram is the first that two sets share, all before it are missing in the other
    set.  The further back it stands, the smaller the other set must be to be similar."""
    size = len(grams)
    order = np.lexsort((grams, classes))[: size - -(-percent * size // 100) + 2]
    grams, classes = grams[order], classes[order]
    single = np.flatnonzero((classes > 0) & (classes <= FREQUENT_CLASS))
    frequent = np.flatnonzero(classes > FREQUENT_CLASS)
    first, second = frequent[np.array([*combinations(range(len(frequent)), 2)], np.int64).reshape(-1, 2).T]
    low, high = np.minimum(grams[first], grams[second]), np.maximum(grams[first], grams[second])
    keys = np.concatenate([grams[single], mix(low + mix(high))])
    # A pair is found by its second n-gram, of which one place is due to the first.
    missing = np.concatenate([single, second - 1])
    reaches = (100 + percent) * (size - missing) // percent - size
    possible = 100 * reaches >= percent * size
    return keys[possible], reaches[possible]


def _describe(words: int, percent: int):
    def describe(table: pa.Table, both: pa.Table) -> pa.Table:
        kind = both["kind"].to_numpy()
        nodes, sets = _nodes(table, words)
        labels, stands = _representatives(table, both.filter(pa.array(kind == 0)), nodes)
        rows = np.flatnonzero(stands)
        _, slots = np.unique(_counted(sets, rows), return_inverse=True)
        classes = joined_answers(both.filter(pa.array(kind == 1)), "u1")[slots]
        grams: list = [None] * len(sets)
        keys: list = [None] * len(sets)
        reaches: list = [None] * len(sets)
        at = 0
        for i in rows:
            mine = classes[at : at + len(sets[i])]
            at += len(sets[i])
            found, reach = index_keys(sets[i], mine, percent)
            if len(found):
                grams[i], keys[i], reaches[i] = sets[i].view(np.int64), found.view(np.int64), reach
        return pa.table({
            "id": table["id"].cast(pa.int64()), "text_hash": table["text_hash"],
            "size": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array(nodes.view(np.int64)), "label": pa.array(labels),
            "grams": pa.array(grams, pa.list_(pa.int64())), "keys": pa.array(keys, pa.list_(pa.int64())),
            "reaches": pa.array(reaches, pa.list_(pa.int64())),
        })

    return describe


def _component() -> Column:
    """The component that a node starts with.  Ids can be missing or repeated, so the node
    tells components apart; the id comes first, so the smallest one names a component."""
    return F.struct(F.col("label").alias("id"), F.col("node"))


def _components(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Compare the members of index entries until none spans two components."""
    indexed = sets.where("keys is not null")
    by_node = indexed.select("node", "size", "grams").repartition("node")
    with Bucketed(by_node, "node", "ngram-sets") as grams:
        return _connected(indexed, grams.table(), percent, scratch)


def _connected(indexed: DataFrame, grams: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    # Sets with few n-grams of their own reach furthest and link most others: they go first.
    entry = Window.partitionBy("key")
    order = entry.orderBy(F.desc("reach"), "node")
    placed = indexed.selectExpr("node", "size", "inline(arrays_zip(keys, reaches)) as (key, reach)").select(
        "*", (F.row_number().over(order) - 1).alias("place"),
        F.lead("reach").over(order).alias("next"), F.min("size").over(entry).alias("least"),
    )
    within_reach = "reach >= least and (place > 0 or next >= least)"
    entries = scratch.materialized(placed.where(within_reach).drop("next", "least"), "ngram-index")
    labels = scratch.materialized(indexed.select("node", _component().alias("label")).distinct(), "ngram-labels")
    first, last = 0, 1
    while True:
        members = entries.join(labels, "node")
        pivots = members.where((F.col("place") >= first) & (F.col("place") < last)).select(
            "key", F.col("node").alias("pivot"), F.col("size").alias("pivot_size"),
            F.col("place").alias("pivot_place"), F.col("label").alias("pivot_label"), F.col("reach").alias("pivot_reach"),
        )
        alike = (F.col("size") <= F.col("pivot_reach")) & (F.col("pivot_size") <= F.col("reach"))
        pairs = (
            members.join(pivots, "key").where(F.col("place") > F.col("pivot_place"))
            .where((F.col("label") != F.col("pivot_label")) & alike)
            .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
        )
        sides = [grams.select(F.col("node").alias(k), F.col("size").alias(f"n_{k}"), F.col("grams").alias(f"g_{k}")) for k in "ab"]
        common = F.size(F.array_intersect("g_a", "g_b"))
        links = scratch.materialized(
            pairs.join(sides[0], "a").join(sides[1], "b")
            .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"),
            "ngram-links",
        )
        if not links.isEmpty():
            # Links join whole components: their labels are the nodes to connect.
            ends = links.join(labels.withColumnRenamed("node", "a").withColumnRenamed("label", "la"), "a").join(
                labels.withColumnRenamed("node", "b").withColumnRenamed("label", "lb"), "b"
            )
            between = scratch.materialized(ends.select(F.col("la").alias("a"), F.col("lb").alias("b")).distinct(), "component-links")
            groups = between.select(F.col("a").alias("node")).union(between.select("b")).distinct()
            merged = smallest_reachable(groups.withColumn("label", F.col("node")), between)
            labels = scratch.materialized(
                labels.join(merged.select(F.col("node").alias("label"), F.col("label").alias("low")), "label", "left")
                .select("node", F.coalesce("low", "label").alias("label")),
                "ngram-labels",
            )
        unsettled = entries.join(labels, "node").groupBy("key").agg(
            F.max("place").alias("top"), F.min("label.node").alias("low"), F.max("label.node").alias("high")
        ).where((F.col("top") > last) & (F.col("low") < F.col("high")))
        # Components only grow, so an entry within one of them is done for good.
        entries = scratch.materialized(entries.join(unsettled, "key", "left_semi"), "ngram-index")
        if entries.isEmpty():
            return labels
        first, last = last, last * PIVOT_GROWTH + 1


def _text_hash(text: Column | str) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _linked(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """What ``link_similar`` returns, with ``text_hash`` and ``component``, which also tells
    groups without ids apart."""
    if not 50 < percent <= 100:
        raise ValueError("the similarity must be over 50 and at most 100 percent")
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), _text_hash(text_col).alias("text_hash")
    )
    n = owners(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        with Cells(rows, "ngram-join") as cells, Scratch(docs.sparkSession) as answers:
            grouped = lambda: cells.table().groupBy("cell")
            nodes = answers.materialized(
                answer_lists(grouped().applyInArrow(_send_nodes(words, n), LISTS), "<i8", _least), "ngram-nodes"
            )
            lists = grouped().cogroup(nodes.groupBy("cell")).applyInArrow(_send_grams(words, n), LISTS)
            classes = answers.materialized(answer_lists(lists, "<u4", _frequency_class), "ngram-classes")
            both = nodes.withColumn("kind", F.lit(0)).unionByName(classes.withColumn("kind", F.lit(1)))
            sets = scratch.materialized(
                grouped().cogroup(both.groupBy("cell")).applyInArrow(_describe(words, percent), SETS), "ngram-described"
            )
        found = _components(sets, percent, scratch).withColumnRenamed("label", "linked")
        alone = F.struct("id", F.col("text_hash").alias("node"))
        component = F.when(F.col("size") == 0, alone).otherwise(F.coalesce("linked", _component()))
        return session.materialized(
            sets.join(found, "node", "left").withColumn("component", component).select(
                "id", F.col("size").alias("n_shingles"), F.nullif("component.id", F.lit(NO_ID)).alias("component_id"),
                "text_hash", F.col("component.node").alias("component"),
            ),
            "similar-texts",
        )


def link_similar(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns ``id``, ``n_shingles`` (distinct n-grams of ``words`` words, A to Z in lower
    case) and ``component_id``, the smallest id reachable over such links.  A text with
    fewer words is one n-gram.  Null texts and texts without words are linked with
    nothing.  A null id ranks after all others.  Documents that share an id, or have none,
    are linked by their texts only."""
    return _linked(docs, words, percent, id_col, text_col).select("id", "n_shingles", "component_id")


def drop_similar(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep the document with the smallest id of each group that ``link_similar`` finds.

    Texts without words have no group and stay.  Rows with the same id and the same text
    stay or go together."""
    found = _linked(docs, words, percent, id_col, text_col).where("component_id <=> id")
    # Several texts of a group can have its smallest id, or none of them an id.
    kept = found.groupBy("component", "id").agg(F.min("text_hash").alias("text_hash"))
    same = docs[id_col].cast("long").eqNullSafe(kept["id"]) & (_text_hash(docs[text_col]) == kept["text_hash"])
    return docs.join(kept, same, "left_semi")

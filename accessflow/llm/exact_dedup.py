"""Exact deduplication: find byte-identical texts without shuffling the corpus.

Every cell of the corpus sends the sorted, Golomb-coded 64-bit fingerprints of its texts
to their owners and gets a bitmap back that marks the fingerprints seen elsewhere.  Only
the marked rows, the suspects, are shuffled, grouped by their bytes.  Copies within a
cell are one fingerprint, and suspects are counted before they are shuffled, so a text
that makes up a third of the corpus costs no more than others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessflow import session
from accessflow.llm.exchange import LISTS, Cells, answer_lists, joined_answers, key_lists, owners

MARKED = "id long, row long, text_sha256 string, suspect string"


def _fingerprints(n_owners: int):
    def send(table: pa.Table) -> pa.Table:
        prints, counts = np.unique(table["fingerprint"].to_numpy().view(np.uint64), return_counts=True)
        return key_lists(table["cell"][0].as_py(), prints, (counts > 1).astype(np.uint8), n_owners)

    return send


def _repeated(slots: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Whether a fingerprint came from two cells, or twice from one."""
    return np.bincount(slots, 1 + copies) > 1


def _mark(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Hash every text; keep the text itself for suspects only."""
    _, slots = np.unique(rows["fingerprint"].to_numpy().view(np.uint64), return_inverse=True)
    suspect = joined_answers(answers, "?")[slots]
    texts = rows["text"].to_pylist()
    return pa.table({
        "id": rows["id"].cast(pa.int64()),
        "row": rows["row"].cast(pa.int64()),
        "text_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
        "suspect": pa.array([t if s else None for t, s in zip(texts, suspect)], pa.string()),
    })


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the copy of its text that stays.

    Returns ``id``, ``keep_id`` (largest id among equal texts), ``group_size``, ``kept``
    and ``text_sha256``.  Null texts equal the empty text.  A null id ranks below all
    others; when several equal rows carry the largest id, exactly one of them is kept."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"),
        text.alias("text"), F.xxhash64(text).alias("fingerprint"),
    )
    with Cells(rows, "exact-dedup") as cells:
        lists = cells.table().select("cell", "fingerprint").groupBy("cell").applyInArrow(
            _fingerprints(owners(spark)), LISTS
        )
        answers = answer_lists(lists, "u1", _repeated)
        marked = session.materialized(
            cells.table().groupBy("cell").cogroup(answers.groupBy("cell")).applyInArrow(_mark, MARKED),
            "exact-dedup-marked",
        )
    best = F.max(F.struct("id", "row")).alias("best")
    groups = (
        marked.where("suspect is not null").groupBy("text_sha256", "suspect")
        .agg(best, F.count("*").alias("size"))
    )
    suspects = marked.where("suspect is not null").join(groups, ["text_sha256", "suspect"])
    alone = marked.where("suspect is null").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    return alone.unionByName(suspects.select(
        "id", F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256",
    ))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without byte-identical copies; of equal texts the largest id stays.

    Columns are unchanged, whatever their names.  Rows that repeat both id and text are one document."""
    kept = find_copies(docs, id_col, text_col).where("kept").select("id", "text_sha256")
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    doc_id, text = (F.col(f"c{docs.columns.index(c)}") for c in (id_col, text_col))
    rows = numbered.withColumns({"doc": doc_id.cast("long"), "sha": F.sha2(F.coalesce(text, F.lit("")), 256)})
    same = F.col("doc").eqNullSafe(F.col("id")) & (F.col("sha") == F.col("text_sha256"))
    order = Window.partitionBy("doc", "sha").orderBy(F.lit(1))
    first = rows.join(kept, same, "left_semi").withColumn("n", F.row_number().over(order)).where("n = 1")
    return first.select(*numbered.columns).toDF(*docs.columns)

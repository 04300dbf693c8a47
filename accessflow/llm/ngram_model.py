"""Score texts with a word bigram model smoothed by deleted interpolation.

A word's probability mixes three estimates: how often it followed the previous word, how
often it occurs at all, and a uniform share that leaves room for unknown words.  How much
to trust each depends on how often the previous word was seen, so the mixture weights are
learned for each bucket of that frequency, by expectation-maximisation on counts from
which the event at hand is deleted: every training token is held out once.

Counts cover the whole corpus.  They never leave their owners: each cell of documents
asks for the counts of its own words and pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from accessflow import session
from accessflow.llm.exchange import LISTS, SUMMARY, Bucketed, Cells, answer_lists, joined_answers, key_lists, owners
from accessflow.llm.hashing import blocks, mix

END = np.uint64(0x6A09E667F3BCC908)
"""Stands for the end of a text, and as the first word's predecessor for its start."""
PAIR = np.uint64(1)
"""Set in the keys of pairs and clear in those of words."""
BINS = 64
"""Log-scale steps in which probabilities are tallied for learning the weights."""
STEPS_PER_OCTAVE = 2
BUCKETS = 40
ROUNDS = 60

SCORES = "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass
class Tokens:
    """Tokens of consecutive texts, each text's words and its end."""

    rows: np.ndarray
    words: np.ndarray
    pairs: np.ndarray


def tokens(column: pa.Array) -> Iterator[Tokens]:
    for block in blocks(column, lower=True):
        n = len(block.bounds) - 1
        at = np.arange(len(block.words)) + block.owners
        words = np.full(len(block.words) + n, END)
        words[at] = block.words
        before = np.append(END, words[:-1])
        rows = block.first + np.repeat(np.arange(n), np.diff(block.bounds) + 1)
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + mix(words))
        yield Tokens(rows, words & ~PAIR, pairs | PAIR)


def _flat(column: pa.Array) -> Tokens:
    parts = list(tokens(column))
    return Tokens(*(np.concatenate([getattr(p, k) for p in parts]) for k in ("rows", "words", "pairs")))


def _count(n_owners: int):
    """Ask about all words and pairs; report how often the training texts have them."""

    def send(table: pa.Table) -> pa.Table:
        found = _flat(table["text"])
        train = np.tile(table["train"].to_numpy()[found.rows], 2)
        keys, slots = np.unique(np.concatenate([found.words, found.pairs]), return_inverse=True)
        return key_lists(table["cell"][0].as_py(), keys, np.bincount(slots[train], minlength=len(keys)).astype("<u4"), n_owners)

    return send


def _total(slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(slots, counts).astype("<u8")


def _sizes(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Tokens and distinct words that an owner holds."""
    word = (keys & PAIR) == 0
    return np.array([counts[word].sum(), (counts[word] > 0).sum()], "<u8").tobytes()


def _counts(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, ...]:
    """For each token: its text's row, and the counts of word, pair and previous word."""
    found = _flat(table["text"])
    _, slots = np.unique(np.concatenate([found.words, found.pairs]), return_inverse=True)
    counts = joined_answers(answers, "<u8").astype(np.int64)[slots]
    word, pair = np.split(counts, 2)
    # Every text ends with the same token, so its count is also that of the texts' starts.
    return found.rows, word, pair, np.append(word[-1:], word[:-1])


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)


def _bins(p: np.ndarray) -> np.ndarray:
    """0 for an impossible event, else 1 and up for ever smaller probabilities."""
    with np.errstate(divide="ignore"):
        steps = np.floor(-STEPS_PER_OCTAVE * np.log2(p))
    return np.where(p > 0, np.minimum(1 + steps, BINS - 1), 0).astype(np.int64)


def _share(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    return np.where(np.asarray(whole) > 0, part / np.maximum(whole, 1), 0.0)


def _tally(total: int):
    """Count training tokens by bucket and by the estimates that remain without them."""

    def tally(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows, word, pair, context = _counts(table, answers)
        train = table["train"].to_numpy()[rows]
        word, pair, context = word[train], pair[train], context[train]
        cell = (_bucket(context - 1) * BINS + _bins(_share(pair - 1, context - 1))) * BINS + _bins(_share(word - 1, total - 1))
        seen = np.bincount(cell)
        at = np.flatnonzero(seen)
        return pa.table({"bin": pa.array(at, pa.int64()), "n": pa.array(seen[at], pa.int64())})

    return tally


def mixture_weights(bins: np.ndarray, n: np.ndarray, distinct: int) -> np.ndarray:
    """Weights of pair, word and uniform estimate for each bucket, from tallied tokens."""
    def middle(b: np.ndarray) -> np.ndarray:
        return np.where(b > 0, 2.0 ** (-(b - 0.5) / STEPS_PER_OCTAVE), 0.0)

    estimates = np.stack([middle(bins // BINS % BINS), middle(bins % BINS), np.full(len(bins), 1 / (distinct + 1))], axis=1)
    bucket = bins // BINS**2
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(ROUNDS):
        parts = weights[bucket] * estimates
        parts *= (n / parts.sum(axis=1))[:, None]
        expected = np.stack([np.bincount(bucket, parts[:, k], BUCKETS) for k in range(3)], axis=1) + 1e-3
        weights = expected / expected.sum(axis=1, keepdims=True)
    return weights


def _score(total: int, distinct: int, weights: np.ndarray):
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows, word, pair, context = _counts(table, answers)
        mixed = weights[_bucket(context)]
        # An unseen previous word has no pair estimate; its weight goes to the others.
        mixed = np.where((context > 0)[:, None], mixed, mixed * [0, 1, 1])
        if not total:
            mixed = np.broadcast_to([0.0, 0.0, 1.0], mixed.shape)
        mixed = mixed / mixed.sum(axis=1, keepdims=True)
        p = mixed[:, 0] * _share(pair, context) + mixed[:, 1] * _share(word, total) + mixed[:, 2] / (distinct + 1)
        base = np.log10((word + 1) / (total + distinct + 1))
        n = len(table)
        return pa.table({
            "id": table["id"].cast(pa.int64()),
            "n_tokens": pa.array(np.bincount(rows, minlength=n), pa.int64()),
            "n_known": pa.array(np.bincount(rows, word > 0, n).astype(np.int64)),
            "train_tokens": pa.array([total] * n, pa.int64()),
            "base_score": np.bincount(rows, base, n), "score": np.bincount(rows, np.log10(p), n),
        })

    return score


def answers_by_cell(answers: DataFrame, label: str) -> Bucketed:
    """Answers stored in the buckets of their cells: they are read twice, shuffled once."""
    buckets = int(answers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Bucketed(answers.repartition(buckets, "cell"), "cell", label)


def counted_texts(cells: Cells, answers: Bucketed) -> PandasCogroupedOps:
    """Every cell's texts beside the answers to it."""
    return cells.table().groupBy("cell").cogroup(answers.table().where(F.col("cell") != SUMMARY).groupBy("cell"))


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``train`` holds and score every row.

    Returns ``id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (add-one word model) and
    ``score``, both as log10 probabilities of the text.  A null text is empty: one end.
    Without training rows every token is equally unknown and the scores are 0."""
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    with Cells(rows, "ngram-model") as cells:
        lists = cells.table().groupBy("cell").applyInArrow(_count(owners(spark)), LISTS)
        with answers_by_cell(answer_lists(lists, "<u4", _total, _sizes), "ngram-counts") as answers:
            sizes = [np.frombuffer(r.answer, "<u8") for r in answers.table().where(F.col("cell") == SUMMARY).collect()]
            total, distinct = (int(x) for x in np.sum(sizes, axis=0)) if sizes else (0, 0)
            both = counted_texts(cells, answers)
            tallied = both.applyInArrow(_tally(total), "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
            # At most BUCKETS * BINS * BINS rows, whatever the size of the corpus.
            bins = np.array([(r.bin, r.n) for r in tallied.collect()], np.int64).reshape(-1, 2)
            weights = mixture_weights(bins[:, 0], bins[:, 1], distinct)
            return session.materialized(both.applyInArrow(_score(total, distinct, weights), SCORES), "ngram-scores")

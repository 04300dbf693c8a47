"""Prepare a corpus for training: the stages from raw documents to token ids.

Each stage takes the documents that the one before it kept, and its result is written
before the next stage reads it.  All stages but the last return the columns of
``documents``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow import session
from accessflow.llm import bpe, decontaminate, exact_dedup, language_id, ngram_join
from accessflow.llm.queries import table, tokenizer_file


def _chosen(docs: DataFrame, describe: Callable[[DataFrame, str], DataFrame], condition: str) -> DataFrame:
    """The documents that meet a condition on what ``describe(docs, text_col)`` adds to them.

    Their columns have numbers for names meanwhile, so none is taken for an added one."""
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    described = describe(numbered, f"c{docs.columns.index('text')}")
    return described.where(condition).select(*numbered.columns).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    model = language_id.learn(docs)
    return _chosen(docs, lambda rows, text: language_id.identify(rows, model, text), "lang_accepted")


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return exact_dedup.drop_copies(docs)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 percent of its five-word runs."""
    return ngram_join.drop_similar(docs, words=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    items = table(spark, sf_dir, "benchmark")
    find = lambda rows, text: decontaminate.find_items(rows, items, text_col=text)
    return _chosen(docs, find, "size(benchmark_items) = 0")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left."""
    coded = bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), columns=["doc_id", "lang", "source"])
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", known_language),
    ("exact dedup", one_of_equal_texts),
    ("near-duplicate join", one_of_similar_texts),
    ("benchmark decontamination", without_benchmarks),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = session.materialized(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""The corpus jobs over a folder of tables: ``documents`` and ``pages`` in, digests out.

Each job runs one operator of this package over the whole table and returns one row per
document or page that is small enough to compare between runs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow import session
from accessflow.llm import (
    bpe, byte_repeats, decontaminate, exact_dedup, language_id, manifest, mixing, ngram_join, ngram_model, resampling,
    substring_dedup, token_files, warc,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id written as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every text stays, and how many there are."""
    return exact_dedup.find_copies(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list what they hold."""
    archives = warc.write_archives(table(spark, folder, "pages"), session.new_run_dir(spark, "warc"))
    return warc.read_archives(archives, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labels of three folds of four."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted"
    )


def tokenized_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a byte-level tokenizer and decode them again."""
    coded = bpe.encode_texts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), columns=["doc_id"])
    return bpe.digests(coded)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files in document order and read them back."""
    files = session.materialized(
        token_files.write_tokens(
            table(spark, folder, "documents"), session.new_run_dir(spark, "tokens"),
            tokenizer_file("word_bpe_49k.json"), end_id=2,
        ),
        "token-file-list",
    )
    return token_files.read_tokens(files, with_tokens=False).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has."""
    cleaned = substring_dedup.remove_repeats(table(spark, folder, "documents"))
    return cleaned.select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model of six folds of seven."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    scores = ngram_model.score_texts(docs, ~held_out).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", F.coalesce(fold("doc_id", 7) == 2, F.lit(False)).alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document contains."""
    found = decontaminate.find_items(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", (F.size("benchmark_items") > 0).alias("contaminated"), "benchmark_items")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 90 percent of their three-word shingles."""
    found = ngram_join.link_similar(table(spark, folder, "documents"), words=3, percent=90)
    return found.withColumnRenamed("id", "doc_id")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 400 bytes and more that occur more than once."""
    cleaned = byte_repeats.remove_repeated_bytes(table(spark, folder, "documents"))
    return cleaned.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def vouched_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write a manifest of all documents and check every document against its root.

    To show what a check finds, the copy that is checked has a fifth of the texts in lower
    case: those that had a capital letter no longer lead to the root."""
    docs = table(spark, folder, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = manifest.row_digest(*columns, F.translate("text", capitals, capitals.lower()))
    leaves = docs.select(
        F.col("doc_id").alias("id"), "source", manifest.row_digest(*columns, F.col("text")).alias("digest"),
        F.when(fold("doc_id", 5) == 0, changed).alias("changed"),
    )
    proofs = manifest.proofs(manifest.write_manifest(leaves, session.new_run_dir(spark, "manifest")))
    checked = proofs.withColumn("folded_root", manifest.folded(F.coalesce("changed", "digest"), F.col("path")))
    return checked.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        manifest.path_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the quarter of the documents that looks most like the benchmark."""
    drawn = resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=25, min_words=20, seed=7)
    return drawn.withColumnRenamed("id", "doc_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources 5 : 2 : 1 to one and a half times the corpus, no document more than twice."""
    mix = mixing.mix_sources(table(spark, folder, "documents"), weights=[5, 2, 1], percent=150, most_uses=2)
    taken = (F.col("size") * F.col("uses")).alias("taken")
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken, "source", "uses", "finish")

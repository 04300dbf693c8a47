"""Results of corpus jobs on small made-up tables against direct computation."""

import base64
import binascii
import collections
import hashlib
import math
import os
import random
import re
import struct

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from accessflow.llm import decontaminate, queries
from accessflow.llm.pieces import load_tokenizer

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = [None, "", " \n", "A b C d e f", "a b c d e f", "a b c d e f", "é ü x 12,5%", "go " * 900, "don't  stop\t\tnow </w> 你好 🙂"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with made-up documents and pages."""
    path = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choice("alpha beta Gamma delta x1 x2 x3".split()) for _ in range(n)) for n in range(1, 60)]
    rows = [(i * 3, t, "en", "s", None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    pages = [(i * 7 % 61, None if i % 9 == 0 else "http://made.up/", t) for i, t in enumerate(texts[:60])]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{path}/pages.parquet")
    return path


def documents(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_archived_pages(spark, folder):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {payload: max(i for i, p in pages.items() if p == payload) for payload in pages.values()}
    expected = {
        (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == i else "revisit", None if last[p] == i else last[p])
        for i, p in pages.items()
    }
    rows = queries.page_archives(spark, folder).collect()
    assert len(rows) == len(pages) and {tuple(r)[:5] for r in rows} == expected


def test_token_digests(spark, folder):
    texts = documents(spark, folder)
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sha = lambda raw: hashlib.sha256(raw).hexdigest()
    for r in queries.tokenized_digests(spark, folder).collect():
        ids = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(decoded.encode()))


def test_token_file_checksums(spark, folder):
    texts = documents(spark, folder)
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in queries.token_file_documents(spark, folder).collect()}
    start = 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids + [2]
        assert found.pop(i) == (start, len(ids), binascii.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert not found


def test_score_counts_and_base(spark, folder):
    texts = documents(spark, folder)
    held_out = {i: binascii.crc32(str(i).encode()) % 7 == 2 for i in texts}
    tokens = {i: [*(w.lower() for w in t.encode().split()), None] for i, t in texts.items()}
    counts = collections.Counter(w for i in texts if not held_out[i] for w in tokens[i])
    n = counts.total()
    rows = queries.text_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        mine = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in mine)
        known = sum(w in counts for w in mine)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[r["doc_id"]], len(mine), known, n)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    assert sum(r["score"] for r in rows if r["held_out"]) > sum(r["base_score"] for r in rows if r["held_out"])


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode())
    words = [w.lower() for w in words]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_contained_items_equal_direct_search(spark):
    """Items quoted whole, in part and with changed words, in short and long texts."""
    rng = random.Random(9)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz")
    items = {i: [word() for _ in range(rng.randint(5, 60))] for i in range(60)}
    texts = {}
    for d in range(200):
        quoted = list(items[rng.randrange(60)])
        for _ in range(rng.randint(0, 4)):
            quoted[rng.randrange(len(quoted))] = word()
        texts[d] = [word() for _ in range(rng.randint(0, 300))] + quoted[: rng.randint(3, 80)] + [word() for _ in range(rng.randint(0, 40))]
    joined = lambda rows: [(i, " ".join(w)) for i, w in rows.items()]
    found = decontaminate.find_items(
        spark.createDataFrame(joined(texts), "doc_id long, text string"), spark.createDataFrame(joined(items), "item_id long, text string")
    )
    sets = {i: shingles(" ".join(w)) for i, w in items.items()}
    expected = {}
    for d, w in texts.items():
        mine = shingles(" ".join(w))
        expected[d] = [i for i, s in sets.items() if len(s & mine) >= decontaminate.CONTAINED * len(s)]
    assert {r["doc_id"]: r["benchmark_items"] for r in found.collect()} == expected
    assert sum(map(len, expected.values())) > 50


def test_pipeline_drops_what_is_planted(spark, data_dir, tmp_path):
    """A copy, a near copy and a quoted benchmark item among real documents whose extra columns have the
    names of those that stages add."""
    source = f"{data_dir}/sf0.001"
    benchmark = spark.read.parquet(f"{source}/benchmark.parquet")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    text = docs.where("length(text) > 1500").orderBy("doc_id").first()["text"]
    item = benchmark.orderBy("item_id").first()["text"]
    planted = [(10**6, text), (10**6 + 1, text), (10**6 + 2, f"{text} further"), (10**6 + 3, f"{text[:700]} {item}"), (10**6 + 4, "1 2 3"), (10**6 + 5, None)]
    rows = spark.createDataFrame([(i, t, "en", "planted", None) for i, t in planted], DOCUMENTS).select(*docs.columns)
    extra = ["lang_accepted", "benchmark_items", "_sha", "_n", "_text", "id", "kept", "sha", "cell"]
    docs.unionByName(rows).withColumns({c: F.lit(f"mine: {c}") for c in extra}).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = left.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == columns, name
    kept = left.collect()
    assert all(r[c] == f"mine: {c}" for r in kept for c in extra)
    assert [r["doc_id"] for r in kept if r["doc_id"] >= 10**6] == []
    assert sum(r["text"] == text for r in kept) <= 1 and len(kept) > 100

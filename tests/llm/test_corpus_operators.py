"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from accessflow import session
from accessflow.llm import (
    bpe, byte_repeats, decontaminate, exact_dedup, exchange, language_id, ngram_join, ngram_model, simple8b,
    substring_dedup, token_files, warc,
)
from accessflow.llm.pieces import PLAIN, load_tokenizer, piece_ids

SCHEMA = "doc_id long, text string, lang string, id string, cell int"


def made_up_texts():
    """Random words with copies, near copies, shared passages, a run of one word, and
    null, empty and blank texts."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    passage = [word() for _ in range(90)]
    texts = [None, "", " \t\n", "one", "one two", "A b C", "a B c", "go " * 300, "go " * 420]
    for i in range(30):
        own = [word() for _ in range(rng.randint(3, 160))]
        texts.append(" ".join(own + passage[: 40 + i * 2] + own[:5] if i % 3 == 0 else own))
    near = texts[12].split()
    texts += [texts[10], texts[10], " ".join(near[:-1] + ["zz"]), " ".join(["yy", *near[1:]])]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "clash", 1) for i, t in enumerate(made_up_texts())]
    rows += [(None, "no id", None, None, None), (3, "one", "en", "repeated", 1)]
    return session.materialized(spark.createDataFrame(rows, SCHEMA).repartition(3), "made-up-texts")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_sorted_hashes_survive_coding():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000):
        keys = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        assert (exchange.decode_sorted(exchange.encode_sorted(keys)) == keys).all()


def test_packed_integers_survive():
    rng = np.random.default_rng(2)
    choices = np.array([0, 1, 200, 50000, 2**59, 2**60, 2**64 - 1], np.uint64)
    for n in (0, 1, 128, 129, 2000):
        values = rng.choice(choices, n)
        assert (simple8b.unpack(*simple8b.pack(values), n) == values).all()


def test_exact_copies(docs, empty):
    rows = exact_dedup.find_copies(docs).collect()
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    assert len(rows) == len(texts) and sum(r["kept"] for r in rows) == len({t for _, t in texts})
    expected = {}
    for i, t in texts:
        expected.setdefault(hashlib.sha256(t.encode()).hexdigest(), []).append(-1 if i is None else i)
    for r in rows:
        group = expected[r["text_sha256"]]
        assert r["group_size"] == len(group) and (-1 if r["keep_id"] is None else r["keep_id"]) == max(group)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({t for _, t in texts})
    assert exact_dedup.find_copies(empty).count() == 0


def test_similar_texts(docs, empty):
    def grams(text):
        w = words((text or "").lower())
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set()

    sets = {r["doc_id"]: grams(r["text"]) for r in docs.where("doc_id is not null").collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    rows = ngram_join.link_similar(docs, words=3, percent=90).collect()
    assert {(r["id"], r["component_id"], r["n_shingles"]) for r in rows if r["id"] is not None} == {
        (i, group[i], len(sets[i])) for i in sets
    }
    assert ngram_join.link_similar(empty).count() == 0


def test_similar_texts_with_missing_or_repeated_ids(spark):
    """Three unrelated groups, two of them with a member without an id, and two texts with
    one id that are near copies of different groups."""
    texts = {g: [f"{g}{i}" for i in range(60)] for g in "abcde"}
    near = lambda g, end: " ".join([*texts[g][:-1], end])
    rows = [(5, near("a", "x")), (9, near("b", "x")), (11, near("c", "x")), (None, near("a", "y")), (None, near("b", "y"))]
    rows += [(20, near("b", "z")), (20, near("c", "z")), (None, near("d", "x")), (None, near("d", "y")), (None, near("e", "x"))]
    docs = session.materialized(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "unclear-ids")
    found = sorted(((r["id"] or 0, r["component_id"] or 0) for r in ngram_join.link_similar(docs).collect()))
    assert found == [(0, 0), (0, 0), (0, 0), (0, 5), (0, 9), (5, 5), (9, 9), (11, 11), (20, 9), (20, 11)]
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"][0]) for r in kept.collect()) == [(0, "d"), (0, "e"), (5, "a"), (9, "b"), (11, "c")]


def test_similar_sets_meet_in_the_index():
    rng = np.random.default_rng(5)
    classes = rng.integers(1, 15, 4000).astype(np.uint8)
    linked = 0
    for _ in range(1500):
        percent = int(rng.choice([60, 80, 90]))
        whole = rng.choice(4000, rng.integers(2, 120), replace=False)
        a, b = (np.unique(rng.permutation(whole)[rng.integers(0, 1 + len(whole) // 8) :]) for _ in range(2))
        common = len(np.intersect1d(a, b))
        if 100 * common < percent * (len(a) + len(b) - common) or len(a) < 2 or len(b) < 2:
            continue
        linked += 1
        found = [dict(zip(*(x.tolist() for x in ngram_join.index_keys(s.astype(np.uint64), classes[s], percent)))) for s in (a, b)]
        assert any(found[0][k] >= len(b) and found[1][k] >= len(a) for k in found[0].keys() & found[1].keys())
    assert linked > 300


def test_repeated_passages(docs, empty):
    texts = [(r["doc_id"] if r["doc_id"] is not None else 10**9, words(r["text"])) for r in docs.collect()]
    first = {}
    for i, w in sorted(texts):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    expected = []
    for i, w in texts:
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        expected.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    rows = substring_dedup.remove_repeats(docs).fillna(10**9, "id").collect()
    assert sorted((r["id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in rows) == sorted(expected)
    assert any(n for _, _, n, _ in expected)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_repeated_bytes(docs, empty):
    texts = [(r["doc_id"] or -1, (r["text"] or "").encode()) for r in docs.collect()]
    seen = {}
    for _, t in texts:
        for k in range(len(t) - 119):
            seen[t[k : k + 120]] = seen.get(t[k : k + 120], 0) + 1
    expected = []
    for i, t in texts:
        gone = {j for k in range(len(t) - 119) if seen[t[k : k + 120]] > 1 for j in range(k, k + 120)}
        spans = sum(j - 1 not in gone for j in gone)
        expected.append((i, len(gone), spans, bytes(x for j, x in enumerate(t) if j not in gone)))
    rows = byte_repeats.remove_repeated_bytes(docs, window=120).collect()
    assert sorted((r["id"] or -1, r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows) == sorted(expected)
    assert byte_repeats.remove_repeated_bytes(empty).count() == 0


def test_benchmark_items(spark, docs, empty):
    text = docs.where("doc_id = 12").first()["text"]
    items = spark.createDataFrame(
        [(1, " ".join(text.split()[2:40]).upper().replace("É", "é")), (2, "none of these words occur here"), (3, "too short"), (4, None)],
        "item_id long, text string",
    )
    found = decontaminate.find_items(docs, items)
    assert found.columns == [*docs.columns, "benchmark_items"]
    hits = {r["doc_id"]: r["benchmark_items"] for r in found.collect() if r["benchmark_items"]}
    assert hits[12] == [1] and all(v == [1] for v in hits.values())
    assert decontaminate.find_items(empty, items).count() == 0
    assert decontaminate.find_items(docs, items.limit(0)).where(F.size("benchmark_items") > 0).count() == 0


def test_benchmark_items_without_an_id(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(20)) for k in "abc")
    items = spark.createDataFrame([(None, a), (None, b), (7, c)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"see {a} here"), (2, f"{b} {c} {a}"), (3, "x " * 20)], "doc_id long, text string")
    found = {r["doc_id"]: r["benchmark_items"] for r in decontaminate.find_items(docs, items).collect()}
    assert found == {1: [None], 2: [7, None], 3: []}


def test_short_benchmark_items_are_not_missed(spark):
    """Items of five to twelve words, at the start of a text and within it."""
    texts = [[f"w{i}x{j}" for j in range(60)] for i in range(400)]
    items = [(2 * i + k, " ".join(t[at : at + 5 + i % 8])) for i, t in enumerate(texts) for k, at in enumerate((0, 30))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [r["doc_id"] for r in found if r["benchmark_items"] != [2 * r["doc_id"], 2 * r["doc_id"] + 1]] == []


def test_scores_are_probabilities(docs, empty):
    rows = ngram_model.score_texts(docs, F.col("doc_id") % 4 != 1).collect()
    assert len(rows) == docs.count() and all(r["score"] < 0 and r["base_score"] < 0 for r in rows)
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    assert {r["n_tokens"] for r in rows if r["id"] in (0, 1, 2)} == {1}
    assert all(r["score"] == 0 for r in ngram_model.score_texts(docs, F.lit(False)).collect())
    assert ngram_model.score_texts(empty, F.lit(True)).count() == 0


def test_counts_are_read_beside_the_texts_without_a_shuffle(docs):
    rows = docs.select(F.col("doc_id").alias("id"), "text")
    with exchange.Cells(rows, "texts") as cells:
        replies = cells.table().select("cell", F.lit(0).alias("owner"), F.lit(b"").alias("answer")).distinct()
        with ngram_model.answers_by_cell(replies, "replies") as answers:
            sizes = ngram_model.counted_texts(cells, answers).applyInArrow(
                lambda texts, found: pa.table({"texts": [len(texts)], "answers": [len(found)]}), "texts long, answers long"
            )
            assert "Exchange" not in sizes._jdf.queryExecution().executedPlan().toString()
            assert sizes.agg(F.sum("texts")).first()[0] == docs.count() and sizes.where("answers <> 1").isEmpty()


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a.test/", "<p>é</p>"), (2, "http://b.test/\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""), (None, "u", "\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r["id"]: r for r in warc.read_archives(warc.write_archives(table, f"{scratch}/warc")).collect()}
    assert bytes(rows[2]["payload"]).decode() == "<p>é</p>" and bytes(rows[None]["payload"]) == b"\r\n\r\n"
    assert (rows[1]["record_type"], rows[1]["refers_to"], rows[1]["payload_bytes"]) == ("revisit", 2, 9)
    assert (rows[3]["refers_to"], rows[4]["record_type"]) == (4, "response")
    assert warc.read_archives(warc.write_archives(table.limit(0), f"{scratch}/none")).count() == 0


def test_tokens_equal_the_tokenizer(docs, empty, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer = load_tokenizer(path)
    for r in bpe.encode_texts(docs, path, columns=["doc_id", "text"]).collect():
        assert r["ids"] == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")
    assert bpe.encode_texts(empty, path).count() == 0
    path = os.path.join(folder, "word_bpe_49k.json")
    tokenizer = load_tokenizer(path)
    files = session.materialized(token_files.write_tokens(docs, f"{scratch}/tokens", path, 2), "files")
    rows = token_files.read_tokens(files).orderBy("start").collect()
    texts = docs.orderBy(F.col("doc_id").asc_nulls_first(), F.coalesce("text", F.lit(""))).collect()
    start = 0
    for r, t in zip(rows, texts, strict=True):
        ids = tokenizer.encode(t["text"] or "", add_special_tokens=False).ids + [2]
        assert (r["id"], r["start"], r["tokens"]) == (t["doc_id"], start, ids)
        start += len(ids)


def test_marked_words_equal_the_tokenizer():
    """Random pieces of Latin letters, signs and the tokenizer's own tokens."""
    words = piece_ids(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng, letters = random.Random(11), [chr(c) for c in range(0x21, 0x180) if PLAIN.fullmatch(chr(c))]
    tokens = [t.removesuffix("</w>") for t in words.tokenizer.get_vocab()]
    made_up = ["".join(rng.choices(x, k=rng.randint(1, n))) for x, n in ((letters, 12), (tokens, 3), ("'tsrelvmdTS1", 9)) for _ in range(20_000)]
    plain = [x for x in made_up if PLAIN.fullmatch(x)]
    ids, sizes = words.words.encode("\n".join(plain))
    assert len(plain) > 40_000 and [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == words.direct(plain)


def test_texts_are_encoded_by_distinct_pieces(monkeypatch):
    """Made-up texts of all kinds of white space, signs and marks have the tokenizer's ids,
    though a piece that many texts share reaches the tokenizer once."""
    words = piece_ids(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng, signs = random.Random(3), [*"ab'sTé|<>\n\t\r\x0b\x0c\x1c\x1f\x85\xa0\u2003\u0301İß中1²\x00\x02   ", "<|endoftext|>", "'re "]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(5000)]
    for some in (texts, [*texts, "a \x01 b"], [], ["", " "]):
        ids, sizes = words.encode(pa.array(some, pa.string()))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1]) if len(some)] == words.direct(some)
    seen, encode = [], words.words.encode
    monkeypatch.setattr(words.words, "encode", lambda lines: seen.extend(lines.split("\n")) or encode(lines))
    words.encode(pa.array(["the cat", "the hat", "the cat"] * 50))
    assert sorted(seen) == ["cat", "hat", "the"]


def test_languages_held_out(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = language_id.identify(docs.where("doc_id % 4 = 0"), language_id.learn(docs.where("doc_id % 4 <> 0")))
    right, n = found.select(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert right > 0.97 * n
    odd = spark.createDataFrame([(None,), ("",), ("12 34",)], "text string")
    assert {tuple(r)[1:] for r in language_id.identify(odd, {"en": b"the and of to"}).collect()} == {("und", 0.0, False)}


def test_language_of_mostly_copies(spark):
    """One page copied very often, whole or with another end, leaves the sample of the
    language's other texts as it is."""
    page = "le chat dort " * 400
    texts = spark.range(500).selectExpr("concat('la maison numero ', id, ' est grande') as text", "'fr' as lang")
    copies = spark.range(400_000).select(F.concat(F.lit(page), (F.col("id") % 2000).cast("string")).alias("text"), F.lit("fr").alias("lang"))
    model = language_id.learn(texts.union(copies))
    numbers = {w for w in model["fr"].decode().split() if w.isdigit()}
    assert 300 < len(numbers) <= 500

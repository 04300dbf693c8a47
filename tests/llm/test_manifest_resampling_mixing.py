"""The dataset manifest, importance resampling and source mixing against plain Python, on
small made-up texts with odd rows."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from accessflow import session
from accessflow.llm import manifest, mixing, resampling

SCHEMA = "doc_id long, source string, text string, digest string, position int, tree int"


def made_up_rows():
    """Three hundred rows of one source, one row of another, rows without id or source, and
    repeated rows; the last columns have the names of columns that the operators use."""
    rng = random.Random(3)
    line = lambda n: " ".join(rng.choice(["Ab", "cé", "d1", "x-y", "GO", "word"]) for _ in range(n))
    shared = line(12)
    texts = ["\n".join([line(rng.randint(0, 9)), shared, "", line(rng.randint(1, 30))]) for _ in range(300)]
    rows = [(i * 3, "hot", t) for i, t in enumerate(texts)]
    rows += [(1, "lone", "One text\n\n \nof two"), (2, None, None), (None, None, ""), (None, "hot", "no id"), (4, "", " \n- ")]
    rows += [(6, "hot", texts[2]), (7, "é", texts[5]), (8, "z", "mute"), (10, "blank", None)]
    return [(*r, "clash", 1, 2) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return session.materialized(spark.createDataFrame(made_up_rows(), SCHEMA).repartition(4), "made-up-rows")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root over the nodes, and each node's siblings on the way up."""
    siblings, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    siblings[i] += "".join(nodes[j] for j in run if j != k)
        members = [[i for k in run for i in members[k]] for run in runs]
        nodes = [sha(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


def leaf(r):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], r[2])))


def stored(spark, docs, folder):
    digest = manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    other = manifest.row_digest(F.col("doc_id"), F.col("source"), F.lit("forged"))
    return manifest.write_manifest(docs.select(F.col("doc_id").alias("id"), "source", digest.alias("digest"), other.alias("forged")), folder)


def test_manifest_proves_every_row(spark, docs, scratch):
    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[r.source].append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(r) for r in sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))] for s in order}
    trees = {s: tree(leaves[s]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    expected = sorted(
        (digest, trees[s][0], root, sha(own + top)) for s, top in zip(order, above) for digest, own in zip(leaves[s], trees[s][1])
    )
    written = stored(spark, docs, f"{scratch}/manifest")
    found = manifest.proofs(written)
    rows = found.select("digest", "subroot", "root", manifest.path_digest(F.col("path"))).collect()
    assert sorted(map(tuple, rows)) == expected and written.root() == root
    honest, forged = manifest.folded(F.col("digest"), F.col("path")), manifest.folded(F.col("forged"), F.col("path"))
    assert found.where((honest != F.col("root")) | (forged == F.col("root"))).isEmpty()


def test_manifest_of_several_stored_levels(spark, scratch):
    rows = spark.range(70_000).select("id", F.lit("one").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    written = manifest.write_manifest(rows, f"{scratch}/large")
    assert len(written.groups) == 4 and written.root() == tree([sha(str(i)) for i in range(70_000)])[0]
    found = manifest.proofs(written)
    assert found.where(manifest.folded(F.col("digest"), F.col("path")) == F.col("root")).count() == 70_000


def test_manifest_of_nothing(spark, docs, scratch):
    written = stored(spark, docs.limit(0), f"{scratch}/nothing")
    assert written.root() is None and manifest.proofs(written).count() == 0


LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    return [zlib.crc32(x.encode()) % 10_000 for x in words + [" ".join(p) for p in zip(words, words[1:])]]


def test_resampling_equals_direct_weights(spark, docs):
    target = spark.createDataFrame([("Go word go\nd1 x",), (None,), ("word cé",)], "text string")
    texts = [(r.doc_id, buckets(r.text)) for r in docs.collect()]
    s = collections.Counter(b for _, found in texts for b in found)
    t = collections.Counter(b for r in target.collect() for b in buckets(r.text))
    sizes = [sum(x.values()) + 10_000 for x in (s, t)]
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * sizes[0] / ((s[b] + 1) * sizes[1])))
    expected = []
    for i, found in texts:
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(sha(f"7:{'' if i is None else i}")[:8], 16)
        expected.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in expected if r[1] >= 39), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    rows = resampling.resample(docs, target).collect()
    comparable = lambda rows: sorted(rows, key=lambda r: [(x is not None, x or 0) for x in r])
    assert comparable(tuple(r)[:4] for r in rows) == comparable(expected)
    assert [tuple(r)[:4] for r in sorted((r for r in rows if r.rank), key=lambda r: r.rank)] == able[: len(able) * 25 // 100]
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == len(texts)


def test_long_lines_are_taken_apart_without_loss(monkeypatch):
    text = " ".join(random.Random(5).choices(["Ab", "cé", "d1", "a.b", "  "], k=500)) + " " + "z" * 60
    whole = sorted(buckets(text))
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE_BYTES", 50)
    found = resampling.line_buckets(text.encode())
    assert sorted(int.from_bytes(found[i : i + 2], "little") for i in range(0, len(found), 2)) == whole


def shared_out(sizes, weights, budget):
    """Targets by the plain rule: share by weight, cap, share the excess again."""
    targets = {}
    while left := [s for s in sizes if s not in targets]:
        rate = (budget - sum(targets.values())) / sum(weights[s] for s in left)
        full = [s for s in left if rate * weights[s] >= 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] for s in full} if full else {s: rate * weights[s] for s in left}
    return targets


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs, [5, 2, 1], percent=150).collect()
    expected = collections.Counter((r.doc_id, r.source, len((r.text or "").split())) for r in docs.collect())
    assert collections.Counter((r.id, r.source, r["size"]) for r in rows) == expected
    sizes, taken = collections.Counter(), collections.Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.uses
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = shared_out(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    longest = max(r["size"] for r in rows)
    assert all(r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source] and r.uses <= 2 for r in rows)
    assert all(abs(taken[s] - targets[s]) <= longest for s in sizes)
    assert sum(taken.values()) <= 1.5 * sum(sizes.values()) < sum(taken.values()) + longest
    again = mixing.mix_sources(docs.repartition(7), [5, 2, 1], percent=150).collect()
    assert collections.Counter(map(tuple, again)) == collections.Counter(map(tuple, rows))
    assert mixing.mix_sources(docs.limit(0), [1], percent=50).count() == 0

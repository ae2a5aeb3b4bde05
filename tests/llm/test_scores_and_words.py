"""Quality scores, importance resampling and spelling variants against plain versions."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_root
from revlens.llm import quality, resampling, spelling

SCHEMA = "doc_id long, text string, score string, word string, n string, rank string"


def rows_of(spark, texts):
    """One row a text, one of them repeated and one without an id, with columns named like results."""
    rows = [(i, t, "s", "w", "n", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[1], *"swnr")], SCHEMA).repartition(4)


# -- quality -----------------------------------------------------------------
def test_quality_of_held_out_documents(spark):
    root = data_root("sf0.01")
    scored = quality.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    held = scored.where("held_out and quality is not null").collect()
    assert len(held) > 50 and sum(r["predicted"] == r["quality"] for r in held) / len(held) > 0.95


def test_batched_walk_equals_a_walk_node_by_node():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    trees = quality.grow(x, y)
    for row, found in zip(x, quality.walk(trees, x)):
        total = trees.base
        for feature, threshold, leaf in zip(*trees[1:]):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert math.isclose(found, 1 / (1 + math.exp(-total)))
    assert ((quality.walk(trees, x) > 0.5) == y).mean() > 0.97


@pytest.mark.parametrize("labels", [[], [1.0, 1.0], [0.0]])
def test_few_or_equal_labels_give_plain_scores(labels):
    x = np.zeros((len(labels), 3))
    found = quality.walk(quality.grow(x, np.array(labels)), np.ones((2, 3)))
    assert ((found >= 0) & (found <= 1)).all() and (labels or (found == 0.5).all())


def test_quality_scores_odd_rows(spark, made_documents, documents, no_documents):
    trees = quality.learn(rows_of(spark, made_documents).select("text", (F.col("doc_id") % 2).alias("label")))
    found = quality.score(rows_of(spark, made_documents), trees, keep=("doc_id", "score", "rank"))
    assert found.columns == ["doc_id", "rank", "score"]
    scores = defaultdict(set)
    for r in found.collect():
        scores[r["doc_id"]].add(r["score"])
    assert len(scores) == len(made_documents) + 1 and all(len(s) == 1 and 0 <= min(s) <= 1 for s in scores.values())
    assert scores[made_documents.index(None)] == scores[made_documents.index("")]
    assert quality.score(no_documents, trees).isEmpty()
    assert quality.learn(no_documents.withColumn("label", F.lit(1))).base == 0


# -- importance resampling ---------------------------------------------------
def plain_buckets(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def test_resampling_equals_a_plain_count(spark, made_documents, no_documents):
    texts = [*made_documents, "one\n\ntwo\nthree four\nfive\n\n", "a\nb\nc\nd", "a\nb\nc\nd", "É x\rÀ{y}\x7fz~9\n", *["same line\nhere"] * 9]
    target = ["one two three four five", "a b c d", None, "Same\nLine here"]
    docs = rows_of(spark, texts)
    corpus = resampling.bucket_counts(docs)
    wanted = resampling.bucket_counts(spark.createDataFrame([(t,) for t in target], "text string"))
    all_rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    s, t = (Counter(b for x in some for b in plain_buckets(x)[1]) for some in ([x for _, x in all_rows], target))
    assert corpus.tolist() == [s[b] for b in range(10_000)] and wanted.tolist() == [t[b] for b in range(10_000)]
    S, T = sum(s.values()), sum(t.values())
    want = []
    for key, text in all_rows:
        n, buckets = plain_buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in buckets)
        h = int(sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        want.append([key, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((w for w in want if w[5] >= 20), key=lambda w: (-w[3], w[0] is None, w[0]))
    for rank, w in enumerate(able[:len(able) * 30 // 100], 1):
        w[4] = rank
    found = resampling.draw(resampling.weigh(docs, resampling.bucket_gains(corpus, wanted)), percent=30)
    got = [[r[c] for c in ("doc_id", "n_features", "weight", "score", "rank", "n_words")] for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(w[4] for w in want)
    assert not resampling.bucket_counts(no_documents).any()
    assert resampling.draw(resampling.weigh(no_documents, corpus)).isEmpty()


# -- spelling ------------------------------------------------------------------
def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts):
    words = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", "".join(
        chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")))
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
    found = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        found.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(found)


@pytest.mark.parametrize("filter_bytes", [8 << 20, 64])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, no_documents, filter_bytes):
    """Invented words: chains of slips, equal neighbouring letters, letters beyond ASCII, and one very long word."""
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    rng = random.Random(5)
    texts = [None, "", "ab " * 9, "Straße, STRASSE; naïveté×x"] * 5
    for base, n in [("aabbccdd", 700), ("élèvesß", 150), ("mmmmmmm", 300), ("x" * 3000, 30), ("planets", 130)]:
        word, times = base, n
        while times >= 4:
            texts += [f"{word.title()} {word},{word}"] * (times // 3) + [word] * (times % 3)
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abcé") + word[at + 1:], word[:at] + "q" + word[at:]])
            times //= rng.choice([2, 5, 6])
    texts += ["orchard"] * 250 + ["orchrd"] * 50 + ["orchrq"] * 10
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, *"swnr") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = sorted((tuple(r) for r in spelling.variants(docs).collect()), key=lambda r: r[0])
    assert found == plain_variants(texts) and any(r[1] != r[2] for r in found if r[1])
    assert spelling.variants(no_documents).isEmpty()

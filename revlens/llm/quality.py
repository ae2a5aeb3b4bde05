"""Quality scores from gradient-boosted trees over document statistics.

Each text becomes a row of plain statistics: shares of letter kinds and signs,
word and line lengths, repetition. Trees are grown on histograms of binned
statistics and kept as arrays, one row a tree, so that a batch of documents
walks down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from revlens.llm.inputs import table
from revlens.llm.tokens import slices

# Labelled documents that the trees are grown on, at most; a wider choice hardly changes them.
FIT_ROWS = 30_000
ROUNDS, DEPTH, BINS = 60, 4, 32
RATE, RIDGE = 0.2, 1.0
GOOD = 0.3

# Byte classes whose shares of a text are statistics.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\t\n\r\v\f", b".", b",",
           b"!?", b"'\"`", b"()[]{}<>", b"-_=+~", b"|/\\", b"#$%&*@^", b":;", bytes(range(128, 256))]
STATISTICS = len(CLASSES) + 11
CLASS_OF = np.full(256, len(CLASSES))
for _i, _members in enumerate(CLASSES):
    CLASS_OF[list(_members)] = _i


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; all are 0 for an empty or null one."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * STATISTICS
    kinds = np.bincount(CLASS_OF, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), len(CLASSES) + 1)
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    n, m = max(len(words), 1), max(len(lines), 1)
    distinct = set(words)
    ends = sum(x[-1] in b".!?" for x in lines)
    return [*kinds[:len(CLASSES)] / len(raw), np.log1p(len(raw)), np.log1p(len(words)), np.log1p(len(lines)), len(raw) / n,
            max(map(len, words), default=0), len(distinct) / n, sum(map(len, distinct)) / len(raw), len(set(lines)) / m,
            n / m, ends / m, sum(w.istitle() for w in distinct) / n]


class Trees(NamedTuple):
    """Full binary trees of one depth: the statistic and threshold of each inner node, and the leaves' values."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray


def grow(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit trees to statistics ``x`` and labels ``y`` (0 or 1) by Newton steps on the logistic loss.

    Without rows every score is one half. With a single class, or statistics
    that tell nothing, all scores are near the share of label 1.
    """
    inner = 2 ** DEPTH - 1
    rate = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(rate / (1 - rate)))
    shape = (ROUNDS, inner)
    trees = Trees(base, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((ROUNDS, inner + 1)))
    if not len(y):
        return trees
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], 1)
    cells = binned + np.arange(x.shape[1]) * BINS
    width = x.shape[1] * BINS
    margin = np.full(len(y), base)
    for t in range(ROUNDS):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first = 2 ** level - 1
            place = ((node - first)[:, None] * width + cells).ravel()
            g, h = (np.bincount(place, np.repeat(v, x.shape[1]), 2 ** level * width).reshape(-1, x.shape[1], BINS).cumsum(2)
                    for v in (slope, bend))
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g ** 2 / (h + RIDGE) + (all_g - g) ** 2 / (all_h - h + RIDGE) - all_g ** 2 / (all_h + RIDGE)
            gain[..., -1] = 0
            best = gain.reshape(len(gain), -1).argmax(1)
            feature, cut = best // BINS, best % BINS
            some = gain.reshape(len(gain), -1).max(1) > 1e-6
            here = slice(first, first + 2 ** level)
            trees.feature[t, here] = feature
            trees.threshold[t, here] = np.where(some, edges[np.minimum(cut, BINS - 2), feature], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), trees.feature[t, node]] > trees.threshold[t, node])
        leaf = node - inner
        steps = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + RIDGE)
        trees.leaf[t] = RATE * steps
        margin += trees.leaf[t, leaf]
    return trees


def walk(trees: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics, all rows and trees level by level."""
    every = np.arange(len(trees.leaf))
    node = np.zeros((len(x), len(every)), np.int64)
    for _ in range(DEPTH):
        node = 2 * node + 1 + (np.take_along_axis(x, trees.feature[every, node], 1) > trees.threshold[every, node])
    return 1 / (1 + np.exp(-trees.base - trees.leaf[every, node - trees.feature.shape[1]].sum(1)))


def learn(labelled: DataFrame, text: str = "text", label: str = "label") -> Trees:
    """Grow trees on all of ``labelled``, whose number of rows the caller bounds; only statistics reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], names=["x", "y"])

    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("double").alias("y")).where("y is not null")
    found = rows.mapInArrow(run, "x array<double>, y double").toArrow()
    x = found["x"].combine_chunks().flatten().to_numpy().reshape(-1, STATISTICS)
    y = found["y"].to_numpy()
    order = np.lexsort((*x.T, y)) if len(y) else []  # sums then do not depend on how rows were dealt
    return grow(x[order], y[order])


def score(docs: DataFrame, trees: Trees, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each row with ``score``, the probability of label 1, from its whole text.

    Null texts count as empty and get the score that the trees give those.
    Null and repeated ids are kept, an empty table gives an empty result, and
    a kept column named ``score`` is replaced.
    """
    carried = [c for c in keep if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                found = walk(trees, np.array([statistics(t) for t in part.column(0).to_pylist()]))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(found)], names=[*carried, "score"])

    kept = docs.select(*carried).schema
    return docs.select(F.col(text).alias("_text"), *carried).mapInArrow(
        run, StructType([*kept, StructField("score", DoubleType())]))


def held_out(key: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(key.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, root: str, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Quality of all documents, learned from at most ``fit_rows`` labelled ones that are not held out."""
    docs = table(spark, root, "documents")
    key = F.col("doc_id")
    known = (table(spark, root, "labels").where(~held_out(key) & F.col("quality").isNotNull())
             .select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    trees = learn(docs.select("doc_id", "text").join(known, "doc_id"))
    return score(docs, trees).select(
        "doc_id", F.coalesce(held_out(key), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))

"""Importance resampling: draw the documents whose wording is nearest to a target collection.

Texts are bags of hashed runs of one to three words. A bucket's gain is the log
ratio of its frequency in the target texts and in all documents; a document's
weight is the sum of its gains. Weighted draws without replacement come from
adding a Gumbel number, fixed by seed and id, and taking the greatest sums.

Counting the corpus uses that many lines occur in many texts: texts are cut at
line ends, each distinct line is counted once and multiplied by how often it
occurs, and word runs that cross a line end are added from the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.inputs import stored, table
from revlens.llm.tokens import slices

BUCKETS = 10_000
# Hashes gathered before they are counted.
GATHERED = 500_000
SEED = 42
MIN_WORDS = 20
PERCENT = 5

# Words are runs of digits, letters and bytes beyond ASCII; capitals A-Z become small, line ends stay, all else is a gap.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b in b"0123456789abcdefghijklmnopqrstuvwxyz\n" or b > 127 else 32
                for b in range(256))


def plain(text: str | None) -> bytes:
    """The words of a text, parted by spaces and line ends."""
    return (text or "").encode().translate(LETTERS)


def run_hashes(words: list[bytes]) -> list[int]:
    """CRC-32 of every run of one to three words joined by one space; each run continues a shorter one."""
    spaced = [b" " + w for w in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced, one))
    return one + two + list(map(crc32, spaced[1:], two))


def crossing_hashes(text: bytes) -> list[int]:
    """CRC-32 of the runs that cross a line end: those that end in a line and begin before it."""
    found: list[int] = []
    before: list[bytes] = []
    for line in text.split(b"\n"):
        head = line.split(None, 2)[:2]
        if not head:
            continue
        if before:
            found.append(crc32(b" ".join([before[-1], head[0]])))
            found += [crc32(b" ".join([*before, head[0]]))] if len(before) > 1 else []
            found += [crc32(b" ".join([before[-1], *head]))] if len(head) > 1 else []
        tail = line.rsplit(None, 2)[-2:]
        before = tail if len(tail) > 1 else [*before, *tail][-2:]
    return found


def _counted(rows: DataFrame, hashes: Callable[[str], list[int]]) -> DataFrame:
    """(bucket, n): hashes of each row's text, times its count; a task sends one row a bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        lists: list[list[int]] = []
        times: list[int] = []

        def add() -> None:
            sizes = [len(x) for x in lists]
            found = np.fromiter(chain.from_iterable(lists), np.int64, sum(sizes)) % BUCKETS
            total[:] += np.bincount(found, np.repeat(times, sizes), BUCKETS).astype(np.int64)
            lists.clear()
            times.clear()

        gathered = 0
        for batch in batches:
            for part in slices(batch, 0):
                for text, n in zip(part.column(0), part.column(1).to_pylist()):
                    lists.append(hashes(text.as_py()))
                    times.append(n)
                    gathered += len(lists[-1])
                    if gathered > GATHERED:
                        add()
                        gathered = 0
        if lists:
            add()
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS, dtype=np.int64), "n": total})

    return rows.mapInArrow(run, "bucket long, n long")


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts, each distinct line hashed once. Null texts hold nothing."""
    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    lines = (texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
             .groupBy("line").agg(F.count(F.lit(1)).alias("n")))
    inside = _counted(lines, lambda line: run_hashes(plain(line).split()))
    across = _counted(texts.where(F.col("text").contains("\n")).withColumn("n", F.lit(1).cast("long")),
                      lambda whole: crossing_hashes(plain(whole)))
    found = np.zeros(BUCKETS, np.int64)
    for r in inside.unionByName(across).groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[r["bucket"]] = r["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed frequencies in target and corpus, in thousandths, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight) for each row, from its whole text; null texts have no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                words, features, weights = [], [], []
                for whole in part.column(1):
                    found = plain(whole.as_py()).split()
                    hashes = run_hashes(found)
                    words.append(len(found))
                    features.append(len(hashes))
                    weights.append(int(gains[np.fromiter(hashes, np.int64, len(hashes)) % BUCKETS].sum()))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (words, features, weights))],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score`` and, for the drawn rows, ``rank`` from 1; equal scores go to the smaller doc_id.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, rounded down. Rows are ranked within score ranges, whose sizes give
    each range its first rank, so no task sees all of them. Repeated rows are
    ranked one by one; a null doc_id comes after others of its score.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    order = [F.col("n_words") < min_words, F.desc("score"), F.asc_nulls_last("doc_id")]
    parts = int(weighed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(scored.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()), "score-ranges")
    sizes = sorted(dealt.groupBy("_part").agg(F.count(F.lit(1)), F.count_if(F.col("n_words") >= min_words)).collect())
    drawn = percent * sum(r[2] for r in sizes) // 100
    firsts, before = [], 0
    for part, n, _ in sizes:
        firsts.append((part, before))
        before += n
    starts = weighed.sparkSession.createDataFrame(firsts, "_part int, _before long")
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (dealt.join(F.broadcast(starts), "_part")
            .withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .drop("_part", "_before"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their weight towards the benchmark texts; the drawn ones have a rank."""
    docs = table(spark, root, "documents")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(table(spark, root, "benchmark")))
    return draw(stored(weigh(docs, gains), "weights")).select("doc_id", "n_features", "weight", "score", "rank")

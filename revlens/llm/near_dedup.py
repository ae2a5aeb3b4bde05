"""Near-duplicate documents by MinHash and an LSH forest.

A document is the set of its word shingles. Each tree of the forest orders the
documents by its own sequence of minimum hashes; documents with a long common
prefix there are probably alike. A region is a group with a common prefix: it
gets as deep as it must to hold a bounded number of documents, so dense parts
of the collection are cut finer than sparse ones. Pairs within a region are
candidates, and a link counts only after comparing the full shingle sets.

Equal sets are one node from the start. Links are then sought in two steps.
The first confirms, for each region, a tree of its most similar pairs, which
joins nearly everything that belongs together. The second confirms all other
candidates that would still join two components.

Where very many documents share a prefix, as those of one large template do,
regions alone could part two that are alike. If such a crowd still has several
components, all its similar pairs between them are found by an exact join on
the documents' rarest shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.inputs import discard, stored, table
from revlens.llm.tokens import slices
from revlens.operators.graph import connected_components

TREES = 16
DEPTHS = (3, 5, 7, 10)  # prefix lengths tried for a region
REGION = 64  # documents in a region
MARGIN = 0.1  # an estimate may miss the true similarity by this much: over three standard errors
BUCKETS = 1 << 20  # hash buckets in which the texts with a shingle are counted

HASHES = TREES * DEPTHS[-1]
MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer than ``words`` words has one shingle, one without words none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().cast(pa.binary()).dictionary_encode()
    known = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
    code = coded.indices.to_numpy()
    real = np.array([len(w) > 0 for w in known], bool)[code] if known else np.zeros(0, bool)
    ends = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    found = hashes[code[real]]
    factors = np.random.default_rng(5).integers(0, 1 << 63, words, np.uint64) * np.uint64(2) + np.uint64(1)
    out = []
    for a, b in zip(ends[:-1], ends[1:]):
        n = min(words, b - a)
        if not n:
            out.append(np.zeros(0, np.uint64))
            continue
        mixed = sum((found[a + i:b - n + 1 + i] * factors[i] for i in range(n)), start=np.uint64(n))
        out.append(np.unique(mixed ^ (mixed >> np.uint64(29))))
    return out


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``HASHES`` permutations."""
    mixed = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    parts = (mixed[i:i + 4096] for i in range(0, len(mixed), 4096))
    return reduce(np.minimum, ((MULTIPLIERS[:, None] * p).min(1) for p in parts))


def sign(docs: DataFrame, words: int) -> DataFrame:
    """(key, n, mark, hashes, sketch): set size, digest of the set, minimum hashes, and their top bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                sets = shingle_sets(part.column(1), words)
                hashes = [minimum_hashes(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([None if h is None else h.astype(">u4").tobytes() for h in hashes], pa.binary()),
                    pa.array([None if h is None else (h * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()
                              for h in hashes], pa.binary())], names=["key", "n", "mark", "hashes", "sketch"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(run, f"key {kind}, n long, mark binary, hashes binary, sketch binary")


def regions(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(region, node) for the regions of all trees that hold two nodes or more, and (crowd, node) for crowded prefixes.

    A prefix shared by more than ``REGION`` nodes is lengthened. Nodes that still
    share the longest one are dealt into regions by hash, and the first of them
    joins each, so that it ties them together. A crowd is all that share one of
    the shortest prefixes, if they are more than ``REGION``.
    """
    width = 4 * DEPTHS[-1]
    prefixes = [F.expr(f"xxhash64(tree, substring(hashes, tree * {width} + 1, {4 * d}))").alias(f"at{d}") for d in DEPTHS]
    live = (nodes.select("node", "hashes", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
            .select("node", *prefixes))
    found, crowds = [], None
    for depth in DEPTHS:
        at = f"at{depth}"
        sizes = live.groupBy(at).agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
        live = stored(live.join(sizes, at), "forest-regions")
        found.append(live.where(f"size <= {REGION}").select(F.col(at).alias("region"), "node"))
        crowded = live.where(f"size > {REGION}")
        live = crowded.drop("size", "first")
        crowds = crowds or crowded.select(F.col(at).alias("crowd"), "node")
    parts = F.expr(f"cast(ceil(size / {REGION}) as int)")
    dealt = crowded.select(F.xxhash64(at, F.pmod(F.xxhash64("node", at), parts)).alias("region"), "node")
    ties = crowded.where("node = first").select(
        F.explode(F.expr(f"transform(sequence(0L, ceil(size / {REGION}) - 1), i -> xxhash64({at}, i))")).alias("region"), "node")
    members = reduce(DataFrame.unionByName, [*found, dealt, ties]).distinct()
    # Trees often agree on a region; it is kept once.
    groups = members.groupBy("region").agg(F.sort_array(F.collect_list("node")).alias("nodes")).where("size(nodes) > 1")
    return groups.select("nodes").distinct().select(F.xxhash64("nodes").alias("region"), F.explode("nodes").alias("node")), crowds


def likely_pairs(members: DataFrame, similarity: float, tree_only: bool) -> DataFrame:
    """Pairs (a, b) of a region's nodes in different components whose estimated similarity may suffice.

    ``members`` has region, node, component and sketch. With ``tree_only``, a
    pair is left out if better pairs already join its nodes.
    """

    def pairs_of(nodes: np.ndarray, component: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
        same = (sketches[:, None] == sketches[None]).mean(2)
        left, right = np.nonzero(np.triu((same >= similarity - (0 if tree_only else MARGIN))
                                         & (component[:, None] != component[None]), 1))
        group = list(range(len(nodes)))
        for i in np.argsort(-same[left, right], kind="stable").tolist():
            a, b = left[i], right[i]
            if tree_only:
                if group[a] == group[b]:
                    continue
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
            yield int(nodes[a]), int(nodes[b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for row in batch.column("rows"):
                rows = row.values
                sketches = np.frombuffer(b"".join(rows.field("sketch").to_pylist()), np.uint8).reshape(len(rows), -1)
                found.update(pairs_of(rows.field("node").to_numpy(), rows.field("component").to_numpy(), sketches))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    rows = members.groupBy("region").agg(F.collect_list(F.struct("node", "component", "sketch")).alias("rows"))
    return rows.select("rows").mapInArrow(run, "a long, b long").distinct()


def rarity(texts: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each of ``BUCKETS`` hash buckets are, as a number that grows with their texts.

    It is 0 where all texts are of one component. ``texts`` has node, component
    and text. The table has the same size whatever the number of texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(BUCKETS, np.int64)
        low, high = np.full(BUCKETS, np.iinfo(np.int64).max), np.full(BUCKETS, -1)
        for batch in batches:
            for part in slices(batch, 2):
                for component, shingles in zip(part.column(1).to_pylist(), shingle_sets(part.column(2), words)):
                    at = bucket(shingles)
                    count[at] += 1
                    low[at] = np.minimum(low[at], component)
                    high[at] = np.maximum(high[at], component)
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, count[at], low[at], high[at])],
                                         names=["bucket", "texts", "low", "high"])

    counted = (texts.select("node", "component", "text").mapInArrow(run, "bucket long, texts long, low long, high long")
               .groupBy("bucket").agg(F.sum("texts").alias("texts"), F.min("low").alias("low"), F.max("high").alias("high")))
    found = counted.where("low < high").select(
        F.col("bucket").cast("int"), F.least(F.lit(255), F.floor(8 * F.log2("texts"))).cast("short").alias("rank")).toArrow()
    ranks = np.zeros(BUCKETS, np.uint8)
    ranks[found["bucket"].to_numpy()] = found["rank"].to_numpy()
    return ranks


def bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def crowd_pairs(texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """All pairs (a, b) in different components that can be similar enough; ``texts`` has node, component and text.

    Shingles are put in one order for all texts, rare ones first. Two sets that
    are similar enough share one among the first few of each, and enough can
    follow it in both. Only those few become rows, without the ones that no
    other component has. Of the texts with a shingle, those of its commonest
    component are compared with the others only, never with each other.
    """
    t = Fraction(round(100 * similarity), 100)
    num, den = t.numerator, t.denominator
    ranks = texts.sparkSession.sparkContext.broadcast(rarity(texts, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                for i, shingles in enumerate(shingle_sets(part.column(2), words)):
                    n = len(shingles)
                    rank = ranks.value[bucket(shingles)]
                    order = np.lexsort((shingles, rank))
                    left = np.arange(n, 0, -1)  # the shingles from this one on
                    order, left = (x[(left * den >= n * num) & (rank[order] > 0)] for x in (order, left))
                    row = part.select([0, 1]).take(pa.array(np.full(len(order), i)))
                    yield pa.RecordBatch.from_arrays(
                        [*row.columns, pa.array(np.full(len(order), n)), pa.array(left), pa.array(shingles[order].view(np.int64))],
                        names=["node", "component", "n", "left", "shingle"])

    ranked = stored(texts.select("node", "component", "text").mapInArrow(
        run, "node long, component long, n long, left long, shingle long"), "crowd-shingles")
    held = ranked.groupBy("shingle", "component").agg(F.count("*").alias("held"))
    main = held.groupBy("shingle").agg(F.max_by("component", F.struct("held", "component")).alias("main"),
                                       F.count("*").alias("components")).where("components > 1").drop("components")
    ranked = stored(ranked.join(main, "shingle").withColumn("inside", F.col("component") == F.col("main")).drop("main"),
                    "crowd-prefixes")
    # The smaller set of a pair needs a shorter prefix than the larger one.
    smaller = ranked.where(f"left * {num + den} >= 2 * n * {num}")

    def meet(x: DataFrame, y: DataFrame) -> DataFrame:
        x, y = x.alias("x"), y.alias("y")
        return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                      & (F.col("x.n") <= F.col("y.n")) & (F.col("x.n") * den >= F.col("y.n") * num)
                      & (F.least("x.left", "y.left") * (num + den) >= (F.col("x.n") + F.col("y.n")) * num)
                      ).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

    return meet(smaller.where("not inside"), ranked).unionByName(
        meet(smaller.where("inside"), ranked.where("not inside"))).distinct()


def confirm(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough; ``texts`` has node and text."""
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                keep = []
                for x, y in zip(shingle_sets(part.column(2), words), shingle_sets(part.column(3), words)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("x")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Components of documents linked by a shingle similarity of at least ``similarity``.

    Returns a row for each input row: ``key``, n_shingles, component_id (the
    smallest key that can be reached over links) and kept (whether that is the
    row's own key). A null text and one without words have no shingles and no
    links. Null keys count as greater than others; rows with a null key that
    are alone are kept. An empty table gives an empty result, and other columns
    are not read.
    """
    # A row is known by its key and text, since keys may be null or repeated.
    rows = docs.select(F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("seal")).alias("key"), F.col(text).alias("text"))
    signed = stored(sign(rows, words), "signatures")
    nodes = stored(signed.where("n > 0").groupBy("mark").agg(
        F.min("key.id").alias("key"), F.min("key").alias("source"), F.first("hashes").alias("hashes"),
        F.first("sketch").alias("sketch")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    members, crowds = regions(nodes)
    members = forest = stored(members.join(nodes.select("node", "sketch"), "node"), "forest-members")
    wanted = members.select("node").unionByName(crowds.select("node")).distinct()
    sources = nodes.select("node", F.col("source").alias("key")).join(wanted, "node")
    texts = stored(rows.join(sources, "key").dropDuplicates(["node"]).select("node", "text"), "candidate-texts")

    pairs = likely_pairs(members.withColumn("component", F.col("node")), similarity, tree_only=True)
    links = stored(confirm(pairs, texts, words, similarity), "links")
    joined = connected_components(links, "a", "b")
    members = members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    more = confirm(likely_pairs(members, similarity, tree_only=False), texts, words, similarity)
    links = stored(links.unionByName(more), "links")
    joined = connected_components(links, "a", "b")

    crowds = stored(crowds.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")), "crowds")
    parted = crowds.groupBy("crowd").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_nodes = crowds.join(parted, "crowd", "left_semi").select("node", "component").distinct()
    if not open_nodes.isEmpty():
        pairs = crowd_pairs(stored(texts.join(open_nodes, "node"), "crowd-texts"), words, similarity)
        links = stored(links.unionByName(confirm(pairs, texts, words, similarity)), "links")
        joined = connected_components(links, "a", "b")

    placed = nodes.select("mark", "node", "key").join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("key").alias("component_id"))
    found = placed.join(least, "component").select("mark", "component_id")
    out = stored(signed.select("key.id", "n", "mark").join(found, "mark", "left")
                 .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                         F.when(F.col("mark").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
                 .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))), "near-groups")
    discard(signed, nodes, forest, texts)
    return out


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their component of near copies: three-word shingles, 85 % in common."""
    return near_duplicates(table(spark, root, "documents"), words=3, similarity=0.85)

"""Exact top-k inner products by norm-bucketed retrieval.

Vectors of similar length share a bucket. The best products found in one bucket
give each query a threshold, and from it each other bucket a local one: the
cosine that a vector of the bucket's greatest length would need. Above 1 the
bucket is passed over. If it is low, only vectors too short are left out; if it
is high, so are those whose largest coordinates lie too far from the query's.
What remains is multiplied out in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.inputs import stored, table

BUCKET_VECTORS = 4096
CELL_BUCKETS = 16  # buckets that a block of queries is sent to at once
BLOCK_QUERIES = 256
LENGTH_STEP = 1.05  # lengths in a bucket differ by this factor at most
COORDINATE_COSINE = 0.4  # local thresholds from here on prune by coordinates
FOCUS = 6  # coordinates compared


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) for each component; null for a vector with a missing or non-finite one."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def candidates(query: np.ndarray, threshold: float, vectors: np.ndarray, lengths: np.ndarray,
               units: np.ndarray) -> np.ndarray:
    """Places of the vectors of a bucket whose product with the query may reach the threshold.

    ``lengths`` fall; ``units`` are the vectors divided by their length.
    """
    size = np.sqrt((query * query).sum(dtype=float))
    if threshold <= 0 or not size or not lengths[0]:
        return np.arange(len(vectors)) if threshold <= 0 else np.arange(0)
    cosine = threshold / (size * lengths[0]) - 1e-9
    if cosine > 1:
        return np.arange(0)
    long_enough = np.searchsorted(-lengths, -threshold / size * (1 - 1e-9), side="right")
    keep = np.arange(long_enough)
    if cosine >= COORDINATE_COSINE:
        unit = query / size
        for c in np.argsort(-np.abs(unit))[:FOCUS]:
            reach = np.sqrt(max(0.0, (1 - cosine * cosine) * (1 - unit[c] * unit[c]))) + 1e-9
            x = units[keep, c]
            # The sphere cap around the query; where it holds the axis itself, the bound is the axis end.
            high = 1.0 if unit[c] >= cosine else unit[c] * cosine + reach
            low = -1.0 if -unit[c] >= cosine else unit[c] * cosine - reach
            keep = keep[(x >= low) & (x <= high)]
    return keep


def search_bucket(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  thresholds: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id and up to k ids and products from the bucket, best first."""
    lengths = np.sqrt((vectors * vectors).sum(1, dtype=float))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    units = vectors / np.maximum(lengths, 1e-300)[:, None]
    for query_id, query, threshold in zip(query_ids, queries, thresholds):
        at = candidates(query, threshold, vectors, lengths, units)
        at = at[ids[at] != query_id]
        scores = vectors[at] @ query
        at, scores = at[scores >= threshold], scores[scores >= threshold]
        best = np.lexsort((ids[at], -scores))[:k]
        yield query_id, ids[at][best], scores[best]


def compare(pairs: DataFrame, k: int) -> DataFrame:
    """Search the bucket of each row for the queries of that row: (query_id, vec_id, score)."""

    def matrix(cell: pa.ListScalar) -> np.ndarray:
        return cell.values.flatten().to_numpy().reshape(len(cell.values), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                found = list(search_bucket(row["ids"].values.to_numpy(), matrix(row["vectors"]),
                                           row["query_ids"].values.to_numpy(), matrix(row["queries"]),
                                           row["thresholds"].values.to_numpy(), k))
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64),
                    "vec_id": np.concatenate([f[1] for f in found]).astype(np.int64),
                    "score": np.concatenate([f[2] for f in found]).astype(np.int64)})

    columns = pairs.select("ids", "vectors", "query_ids", "queries", "thresholds")
    return columns.mapInArrow(run, "query_id long, vec_id long, score long")


def one_each(rows: DataFrame) -> DataFrame:
    """One row for each id, without null ids and vectors."""
    return rows.where("vector is not null and vec_id is not null").dropDuplicates(["vec_id"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k greatest inner products of each query with all vectors but its own.

    Both tables are (vec_id long, vector array<long>), with distinct ids: of
    rows that share one, any one takes part.
    Returns query_id, rank from 1, vec_id and score; ties go to the smaller
    vec_id. Null vectors and rows without an id take no part, and vectors of another dimension are not
    compared. Queries are handled in blocks and vectors in buckets of bounded
    size; each block meets each bucket once.
    """
    size = F.size("vector").alias("dim")
    length = F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + double(x) * x))")
    step = F.floor(F.log(F.greatest(length, F.lit(1.0))) / float(np.log(LENGTH_STEP)))
    sound = stored(one_each(vectors).select("vec_id", "vector", size, step.alias("step")), "vectors")
    # A few hundred length steps at most: each gets as many buckets as its vectors fill.
    first, nth, dims = F.lit(None).cast("long"), 0, {}
    parts = F.lit(1)
    for r in sound.groupBy("dim", "step").count().orderBy("dim", F.desc("step")).collect():
        here = (F.col("dim") == r["dim"]) & (F.col("step") == r["step"])
        n = -(-r["count"] // BUCKET_VECTORS)
        first, parts = F.when(here, F.lit(nth)).otherwise(first), F.when(here, F.lit(n)).otherwise(parts)
        dims.setdefault(r["dim"], [nth, nth])[1] = nth + n - 1
        nth += n
    spark = vectors.sparkSession
    if not dims:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    buckets = stored(
        sound.withColumn("bucket", first + F.pmod(F.xxhash64("vec_id"), parts)).groupBy("dim", "bucket")
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select("dim", "bucket", F.floor(F.col("bucket") / CELL_BUCKETS).alias("cell"), F.col("rows.vec_id").alias("ids"),
                F.col("rows.vector").alias("vectors")), "vector-buckets")

    asked = one_each(queries).select("vec_id", "vector", size)
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def in_blocks(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("dim", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
                .agg(F.collect_list(F.struct("vec_id", "vector", "threshold")).alias("rows"))
                .select("dim", F.col("rows.vec_id").alias("query_ids"), F.col("rows.vector").alias("queries"),
                        F.col("rows.threshold").alias("thresholds")))

    spans = F.create_map(*(F.lit(x) for d, (a, b) in dims.items() for x in (d, f"{a} {b}")))
    span = F.split(F.element_at(spans, F.col("dim")), " ")
    nothing = F.lit(float("-inf"))
    start = in_blocks(asked.withColumn("threshold", nothing)).withColumn("bucket", span[0].cast("long"))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    known = (compare(start.join(buckets, ["dim", "bucket"]), k).withColumn("rank", F.row_number().over(by_query))
             .where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("threshold")))
    ready = in_blocks(asked.join(known, "vec_id", "left").withColumn("threshold", F.coalesce("threshold", nothing)))
    first_cell, last_cell = (F.floor(span[i].cast("long") / CELL_BUCKETS) for i in (0, 1))
    everywhere = ready.withColumn("cell", F.explode(F.sequence(first_cell, last_cell)))
    # Sort-merge: Spark takes the queries for as small as they were before they were repeated for each cell, and would broadcast them.
    return (compare(everywhere.hint("merge").join(buckets, ["dim", "cell"]), k).withColumn("rank", F.row_number().over(by_query))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five greatest products of every fiftieth embedding with all others."""
    vectors = table(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)

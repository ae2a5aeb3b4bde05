"""Graph operators on edge DataFrames: connected components and hub/authority scores.

Both iterate DataFrame joins and aggregations and cut the lineage after each
round with a reliable checkpoint in the session's checkpoint folder, so an
executor lost mid-run costs one round, not the whole history. Only scalars
(a convergence flag, a vector norm) travel to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.numbering import numbered
from revlens.session import work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and all its smaller neighbours to the smallest of them."""
    low = edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    spokes = (edges.join(low, F.col("a") == F.col("u"))
              .select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b")))
    hubs = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(hubs).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 100,
                         ) -> DataFrame:
    """(node, component) for every node of an undirected graph; component = smallest node id.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014) until the edge
    set is a forest of stars centred on each component's smallest node, which
    takes O(log n) rounds. Each round is a few shuffles of the edge set; a
    high-degree node's edges are spread by adaptive skew-join handling.
    """
    spark = edges.sparkSession
    work_dir(spark)
    oriented = (edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
                .where(F.col("a") != F.col("b")).distinct())
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    current = oriented.checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        # A forest of stars: every larger end has one edge, and none is also the smaller end of an edge.
        ends = current.select(F.col("a").alias("n"), F.lit(1).alias("edges")).unionByName(
            current.select(F.col("b").alias("n"), F.lit(0).alias("edges")).distinct())
        crowded = ends.groupBy("n").agg(F.sum("edges").alias("up"), F.min("edges").alias("centre"))
        if crowded.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("centre") == 0))).isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (nodes.join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


# Links of one right-hand node that are kept together.
PART_LINKS = 20_000


class Links:
    """Distinct links between two kinds of nodes, along which numbers are summed up again and again.

    Nodes are numbered. The links are cached twice, dealt by their left and by
    their right node, so a sum shuffles numbers only, never links. A right-hand
    node may hold a large share of all links, so those of a node are dealt over
    parts of about ``PART_LINKS``. Links with a null node are left out.
    """

    def __init__(self, edges: DataFrame, left: str, right: str, partitions: int | None = None, part_links: int = PART_LINKS):
        spark = edges.sparkSession
        work_dir(spark)
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        pairs = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct().checkpoint()
        self.left = numbered(pairs, left, "left").checkpoint()
        self.right = numbered(pairs, right, "right").checkpoint()
        parts = pairs.groupBy(right).agg(F.ceil(F.count(F.lit(1)) / part_links).cast("int").alias("parts"))
        links = pairs.join(self.left, left).join(self.right.join(parts, right), right).select("left", "right", "parts")
        self.by_left = links.repartition(n, "left").persist()
        self.by_right = (self.by_left.select("left", "right", F.pmod("left", "parts").alias("part"))
                         .repartition(n, "right", "part").persist())
        # Filled before the first sum, which is planned by how they are dealt.
        self.by_right.count()

    def right_sums(self, values: DataFrame) -> DataFrame:
        """(right, parts, value): the sum of the ``value`` of each right-hand node's neighbours, given (left, value)."""
        return (self.by_left.join(values.hint("shuffle_hash"), "left").groupBy("right")
                .agg(F.sum("value").alias("value"), F.first("parts").alias("parts")))

    def left_sums(self, values: DataFrame) -> DataFrame:
        """(left, value): the sum of the ``value`` of each left-hand node's neighbours, given (right, parts, value)."""
        every = values.select("right", "value", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        return self.by_right.join(every.hint("shuffle_hash"), ["right", "part"]).groupBy("left").agg(F.sum("value").alias("value"))

    def release(self) -> None:
        self.by_right.unpersist()
        self.by_left.unpersist()


def hits_hubs(edges: DataFrame, hub: str = "hub", authority: str = "authority", rounds: int = 50,
              partitions: int | None = None, checkpoint_every: int = 5) -> DataFrame:
    """Hub scores after ``rounds`` of the HITS iteration (Kleinberg, 1999) on distinct edges.

    Each round sets every authority to the sum of its hubs' scores and every
    hub to the sum of its authorities' scores, then scales each vector to
    unit Euclidean norm. A positive scale never changes the direction of the
    next vector, so scaling only every ``checkpoint_every`` rounds (when the
    hub vector is also checkpointed to cut the lineage, and its norm read as
    one scalar) and once at the end gives the same unit vectors, while
    values stay far inside double range in between.
    """
    links = Links(edges, hub, authority, partitions)
    scores = links.left.select("left", F.lit(1.0).alias("value"))
    try:
        for i in range(1, rounds + 1):
            scores = links.left_sums(links.right_sums(scores))
            if i % checkpoint_every == 0 or i == rounds:
                raw = scores.checkpoint()
                norm = raw.agg(F.sqrt(F.sum(F.col("value") * F.col("value")))).first()[0] or 1.0
                scores = raw.select("left", (F.col("value") / F.lit(norm)).alias("value"))
        return scores.join(links.left, "left").select(hub, F.col("value").alias("score"))
    finally:
        links.release()

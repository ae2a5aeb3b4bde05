"""URL filter: fixed rules first, then trust and distrust spread over the links between hosts.

Rules such as ``example.org/es/`` allow or block the pages under a host and
path. They also make seeds: a host is trusted by the share of its pages that
rules allow and distrusted by the share that they block. Trust follows links
(who a good host links to is probably good), distrust runs against them (who
links to a bad host is probably bad), both as personalised PageRank. Pages that
no rule fits get the verdict of their host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.inputs import stored, table

# Rule -> verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

TOLERANCE = 1e-6  # relative growth at which scores count as settled
TIE = 1e-5  # trust and distrust that differ by less than this share are equal

# Host of each absolute or scheme-relative link in a page.
LINKED_HOST = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for null or a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (lower_ascii(F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def fitting_rule(rules: list[str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, path = rule.partition("/")
        under = (F.col("host") == site) | F.col("host").endswith(f".{site}")
        out = F.when(under & F.col("path").startswith(slash + path), F.lit(rule)).otherwise(out)
    return out


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted edges between different hosts that have pages: (src, dst, weight).

    A host links to the hosts in its pages' HTML, and a subdomain and its
    parent hosts link to each other. Links are counted before the shuffle, so
    a host with very many pages sends one row for each host it links to.
    """
    hosts = pages.select("host").where("host <> ''").distinct()
    found = pages.select(F.col("host").alias("src"), F.explode(
        F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))).alias("dst")).withColumn("dst", lower_ascii("dst"))
    linked = found.where("src <> '' and src <> dst").groupBy("src", "dst").agg(F.count("*").alias("weight"))
    linked = linked.join(hosts.withColumnRenamed("host", "dst"), "dst", "left_semi")
    labels = F.split("host", r"\.")
    above = (hosts.select(F.col("host").alias("src"), labels.alias("labels"))
             .where(F.size("labels") > 1)
             .select("src", F.explode(F.expr("transform(sequence(2, size(labels)), "
                                             "i -> array_join(slice(labels, i, size(labels)), '.'))")).alias("dst"))
             .join(hosts.withColumnRenamed("host", "dst"), "dst", "left_semi").withColumn("weight", F.lit(1)))
    below = above.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    return (linked.unionByName(above).unionByName(below)
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def spread(edges: DataFrame, seeds: DataFrame, follow: float = 0.85) -> DataFrame:
    """Personalised PageRank of trust and distrust together: (kind, host, score).

    ``edges`` (kind, src, dst, share) and ``seeds`` (kind, host, seed) hold both
    kinds, so each round is one join and one aggregation. Scores only grow.
    Spreading ends when five rounds let no score, however small, grow by more
    than ``TOLERANCE`` of itself; by then every host that links lead to has one.
    """
    kept = seeds.select("kind", "host", (F.col("seed") * (1 - follow)).alias("score"))
    scores = kept
    while True:
        before = scores
        for _ in range(5):
            passed = (edges.join(scores.withColumnRenamed("host", "src"), ["kind", "src"])
                      .select("kind", F.col("dst").alias("host"), (F.col("score") * F.col("share") * follow).alias("score")))
            scores = passed.unionByName(kept).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = stored(scores, "host-scores")
        old = before.withColumnRenamed("score", "old")
        if scores.join(old, ["kind", "host"], "left").where(
                F.col("score") > F.coalesce("old", F.lit(0.0)) * (1 + TOLERANCE)).isEmpty():
            return scores


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, page: str = "page_id") -> DataFrame:
    """Verdict for each page from ``page``, url and html.

    Returns ``page``, host, path, rule, verdict and the host's trust and
    distrust. The rule's verdict holds where a rule fits. Other pages are
    blocked if their host is more distrusted than trusted, and allowed
    otherwise, also where nothing is known of the host. Null URLs and HTML
    count as empty, repeated rows each get their verdict, and an empty table
    gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    parsed = pages.select(F.col(page).alias("page"), host.alias("host"), path.alias("path"), "html").withColumn(
        "rule", fitting_rule(list(rules))).withColumn("ruled", verdict)
    shares = parsed.where("host <> ''").groupBy("host").agg(
        F.avg(F.when(F.col("ruled") == "allow", 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)).alias("distrust"))
    seeds = stored(shares.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "seed")).where("seed > 0"),
        "host-seeds")
    links = stored(host_links(parsed), "host-links")
    ways = links.withColumn("kind", F.lit("trust")).unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", F.lit("distrust").alias("kind")))
    total = ways.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    edges = stored(ways.join(total, ["kind", "src"]).select("kind", "src", "dst",
                                                           (F.col("weight") / F.col("total")).alias("share")), "host-edges")
    scores = spread(edges, seeds).groupBy("host").agg(
        *(F.sum(F.when(F.col("kind") == k, F.col("score"))).alias(k) for k in ("trust", "distrust")))
    def known(score: str) -> Column:
        return F.coalesce(F.col(score), F.lit(0.0))

    return parsed.drop("html").join(scores, "host", "left").select(
        F.col("page").alias(page), "host", "path", "rule",
        F.coalesce("ruled", F.when(known("distrust") > known("trust") * (1 + TIE), "block").otherwise("allow")).alias("verdict"),
        known("trust").alias("trust"), known("distrust").alias("distrust"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages with the verdict on their URL."""
    return judge_urls(table(spark, root, "pages"))

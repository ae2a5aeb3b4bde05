"""Vector search against all products, and URL verdicts on hand-made pages."""

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import url_filter, vector_search


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_VECTORS", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 12))
    vectors = [(centres[i % 8] + rng.normal(size=12) * 0.2) * rng.choice([0.1, 1, 3]) for i in range(700)]
    vectors += [vectors[0]] * 20 + [np.zeros(12)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [1.0, None]), (1000, [float("nan")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    found = vector_search.top_products(table, table.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    whole = [np.floor(v * 256).astype(int) for v in vectors]
    want = []
    for q in range(0, len(whole), 50):
        best = sorted((-int(whole[q] @ w), i) for i, w in enumerate(whole) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == want
    nothing = table.limit(0)
    assert vector_search.top_products(nothing, nothing, 5).isEmpty()


def test_repeated_queries_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_VECTORS", 10)
    table = spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.col("id") % 11, F.lit(5).cast("long")).alias("vector"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "6000")  # above the size of the queries, below that of all vectors
    try:
        found = vector_search.top_products(table, table.where("vec_id % 50 = 0"), 5)
        assert len(found.collect()) == 40
    finally:
        spark.conf.set(threshold, before)
    lines = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].split("\n")
    repeated = [i for i, line in enumerate(lines) if "Generate explode" in line]
    assert repeated
    for i in repeated:
        depth, above = len(lines[i]) - len(lines[i].lstrip(" :+-*()0123456789")), []
        for line in reversed(lines[:i]):
            at = len(line) - len(line.lstrip(" :+-*()0123456789"))
            if at < depth:
                depth = at
                above.append(line)
        assert not [line for line in above if "BroadcastExchange" in line]


def test_rules_come_before_links(spark):
    link = '<a href="https://{}/x">x</a>'.format
    pages = spark.createDataFrame([
        (1, "https://Example.ORG/en/5?a=/es/", link("friend.net")), (2, "http://example.org/es/1", None),
        (3, "http://w.example.org/en/17", ""), (4, "http://bad.com/de/1", None), (5, "http://farm.net/", link("bad.com")),
        (6, "http://friend.net/a#b", None), (7, None, None), (8, "no address", None), (9, "http://other.net", link("x.net")),
        (9, "http://other.net", link("x.net"))], "page_id long, url string, html string").withColumn("trust", F.lit("t"))
    found = [tuple(r)[:5] for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert found == [
        (1, "example.org", "/en/5", "org/", "allow"), (2, "example.org", "/es/1", "example.org/es/", "block"),
        (3, "w.example.org", "/en/17", "example.org/en/1", "block"), (4, "bad.com", "/de/1", "com/de/", "block"),
        (5, "farm.net", "/", None, "block"), (6, "friend.net", "/a", None, "allow"), (7, "", "", None, "allow"),
        (8, "", "", None, "allow"), (9, "other.net", "", None, "allow"), (9, "other.net", "", None, "allow")]
    assert url_filter.judge_urls(pages.limit(0)).isEmpty()


def test_faint_and_far_distrust_counts(spark):
    """Invented hosts: distrust of 1e-10 two links away, and of a chain of 14 links."""
    def edges(kind, rows):
        return spark.createDataFrame([(kind, *r) for r in rows], "kind string, src string, dst string, share double")

    chain = [(f"h{i}", f"h{i + 1}", 1.0) for i in range(14)]
    seeds = spark.createDataFrame([("distrust", "h0", 1.0), ("distrust", "bad", 1.0)], "kind string, host string, seed double")
    found = url_filter.spread(edges("distrust", [*chain, ("bad", "near", 5e-5), ("near", "far", 5e-5)]), seeds)
    scores = {r["host"]: r["score"] for r in found.collect()}
    assert np.allclose([scores[f"h{i}"] for i in range(15)], 0.15 * 0.85 ** np.arange(15), rtol=1e-6, atol=0)
    assert np.isclose(scores["far"], 0.15 * (0.85 * 5e-5) ** 2, rtol=1e-6, atol=0)


def test_pages_far_from_a_blocked_host_are_blocked(spark):
    link = '<a href="https://{}/">x</a>'.format
    pages = [(0, "http://bad.com/de/1", None), (1, "http://h1.net/", link("bad.com"))]
    pages += [(i, f"http://h{i}.net/", link(f"h{i - 1}.net")) for i in range(2, 15)]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == 15 and {r["verdict"] for r in found} == {"block"}

"""Graph and proximity operators against brute force on small graphs and point sets."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from revlens.operators.geo import pairs_within
from revlens.operators.graph import Links, connected_components, hits_hubs
from revlens.operators import similarity
from revlens.operators.similarity import similar_pairs


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # A long path, which needs many rounds of naive label propagation.
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = union_find(edges)
    assert got == {n: c for n, c in expected.items()}


def test_components_of_sparse_two_sided_graphs(spark):
    graphs = [[("u1", "v1"), ("u3", "v1"), ("u2", "v2"), ("u3", "v2")]]
    for seed in range(4):
        rng = random.Random(seed)
        graphs.append([(f"u{rng.randrange(60):02d}", f"v{rng.randrange(50):02d}") for _ in range(55)])
    for edges in graphs:
        df = spark.createDataFrame(edges, "src string, dst string")
        assert {r.node: r.component for r in connected_components(df).collect()} == union_find(edges)


def test_hits_matches_power_iteration(spark):
    rng = random.Random(3)
    edges = sorted({(f"u{rng.randrange(30)}", f"b{rng.randrange(8)}") for _ in range(70)})
    df = spark.createDataFrame(edges, "hub string, authority string")
    got = {r.hub: r.score for r in hits_hubs(df, rounds=50).collect()}
    hubs = sorted({h for h, _ in edges})
    auths = sorted({a for _, a in edges})
    m = np.zeros((len(hubs), len(auths)))
    for h, a in edges:
        m[hubs.index(h), auths.index(a)] = 1
    h = np.ones(len(hubs))
    for _ in range(50):
        a = m.T @ h
        a /= np.linalg.norm(a)
        h = m @ a
        h /= np.linalg.norm(h)
    for i, name in enumerate(hubs):
        assert math.isclose(got[name], h[i], abs_tol=1e-12)


def haversine(p, q):
    (la1, lo1), (la2, lo2) = p, q
    f1, f2 = math.radians(la1), math.radians(la2)
    a = math.sin((f2 - f1) / 2) ** 2 + math.cos(f1) * math.cos(f2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


def test_pairs_within_match_all_pairs(spark):
    rng = random.Random(11)
    pts = []
    for i in range(150):
        # Clusters in a city, near the date line and near a pole.
        base = rng.choice([(40.0, -80.0), (10.0, 179.999), (89.995, 20.0), (-33.0, 151.0)])
        pts.append((f"p{i:03d}", base[0] + rng.uniform(-0.01, 0.01),
                    ((base[1] + rng.uniform(-0.01, 0.01) + 180) % 360) - 180))
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {(r.id_a, r.id_b): r.distance_km for r in pairs_within(df, "id", "lat", "lon", 1.0).collect()}
    expected = {}
    for a, b in itertools.combinations(sorted(pts), 2):
        d = haversine(a[1:], b[1:])
        if d <= 1.0:
            expected[(a[0], b[0])] = d
    assert set(got) == set(expected)
    for k, d in expected.items():
        assert math.isclose(got[k], d, rel_tol=1e-9, abs_tol=1e-9)


def test_similar_pairs_match_all_pairs(spark):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(40)]
    docs = []
    for i in range(80):
        words = rng.sample(vocab, rng.randint(5, 14))
        if i % 4 == 0 and docs:
            # Copies of the previous document, several of the same set in a row.
            words = list(docs[-1][1])
            if i % 8 == 0:
                words.append(rng.choice(vocab))
        docs.append((f"d{i:03d}", words))
    df = spark.createDataFrame(docs, "id string, words array<string>")
    rows = similar_pairs(df, "id", "words", 0.9, 5).collect()
    got = {(r.id_a, r.id_b): r.jaccard for r in rows}
    assert len(rows) == len(got)
    expected = {}
    for (ia, wa), (ib, wb) in itertools.combinations(sorted(docs), 2):
        sa, sb = set(wa), set(wb)
        if len(sa) >= 5 and len(sb) >= 5:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.9:
                expected[(ia, ib)] = j
    assert got == expected
    assert expected


def test_unlike_sets_of_frequent_words_are_no_candidates(spark, monkeypatch):
    rng = random.Random(9)
    docs = [set(rng.sample(range(150), rng.randint(20, 90))) for _ in range(300)]
    docs += [d - set(rng.sample(sorted(d), 2)) | {200 + i} for i, d in enumerate(docs[:60])]
    df = spark.createDataFrame([(i, [str(w) for w in d]) for i, d in enumerate(docs)], "id long, words array<string>")
    kept, write = {}, similarity.written
    monkeypatch.setattr(similarity, "written", lambda rows, name: kept.setdefault(name, write(rows, name)))
    for threshold, per_cent in ((0.9, 90), (0.8, 80)):
        kept.clear()
        got = {(r.id_a, r.id_b) for r in similar_pairs(df, "id", "words", threshold).collect()}
        assert got == {(i, j) for i, j in itertools.combinations(range(len(docs)), 2)
                       if 100 * len(docs[i] & docs[j]) >= per_cent * len(docs[i] | docs[j])}
        assert len(got) > 20
        assert kept["similar-candidates"].count() < 200


def test_search_moves_few_bytes_for_each_part_of_a_set(spark, monkeypatch):
    df = spark.createDataFrame([(i, [f"w{j}" for j in range(i, i + 40)]) for i in range(5)], "id long, words array<string>")
    kept, write = {}, similarity.written
    monkeypatch.setattr(similarity, "written", lambda rows, name: kept.setdefault(name, write(rows, name)))
    members, pairs = similarity.similar_sets(df, "id", "words", 0.9)
    assert pairs.count() == 7  # neighbours share 39 of 41 words, those two apart 38 of 42
    assert {t for _, t in kept["similar-candidates"].dtypes} == {"bigint"}
    assert {len(r.g) for r in members.collect()} == {32}


def test_sums_along_links_shuffle_numbers_only(spark):
    """One restaurant has most links, which are dealt over several parts."""
    edges = {(f"u{u}", f"b{b}") for u in range(60) for b in (0, 1 + u % 7, 1 + u % 5)}
    df = spark.createDataFrame([*edges, *edges, (None, "b1"), ("u1", None)], "user string, place string")
    links = Links(df, "user", "place", part_links=9)
    sums = links.right_sums(links.left.select("left", F.col("left").cast("double").alias("value")))
    back = links.left_sums(sums)
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan.split("InMemoryRelation")[0]
    number = {r.user: r.left for r in links.left.collect()}
    place = {b: sum(number[u] for u, c in edges if c == b) for _, b in edges}
    got = {r.user: r.value for r in back.join(links.left, "left").collect()}
    assert got == {u: sum(place[b] for v, b in edges if v == u) for u in number}
    assert max(r.parts for r in sums.collect()) == 7
    links.release()

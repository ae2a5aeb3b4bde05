"""Approximate analyses against exact answers computed from the same curated rows."""

import math
from collections import defaultdict

import pytest

from compare import data_root
from revlens.plans import ratings, reviewers
from revlens.plans.inputs import Curated


def test_distinct_reviewers_of_restaurants_with_few(spark):
    rows = spark.range(3000).selectExpr("id as business_id", "explode(sequence(0, id % 20)) as n").selectExpr(
        "business_id", "business_id * 100 + n as user_id")
    found = reviewers.approx_distinct_reviewers(rows)
    assert found.where("abs(n_users_est - (business_id % 20 + 1)) > 0.1 * (business_id % 20 + 1)").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_reviewer_estimates_within_ten_percent(spark, scale):
    root = data_root(scale)
    got = {r.business_id: (r.n_reviews, r.n_users_est) for r in reviewers.approx_distinct_reviewers_at(spark, root)
           .collect()}
    users, counts = defaultdict(set), defaultdict(int)
    for r in Curated(spark, root).reviews.select("business_id", "user_id").collect():
        counts[r.business_id] += 1
        if r.user_id is not None:
            users[r.business_id].add(r.user_id)
    assert set(got) == set(counts)
    for b, (n, est) in got.items():
        exact = len(users[b])
        assert n == counts[b]
        assert abs(est - exact) <= 0.10 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_bounds(spark, scale):
    root = data_root(scale)
    got = {r.state: r for r in ratings.approx_review_length_quantiles_at(spark, root).collect()}
    c = Curated(spark, root)
    states = {r.b_id: r.state for r in c.business.select("b_id", "state").collect()}
    lengths = defaultdict(list)
    for r in c.reviews.select("business_id", "review").collect():
        if r.review is not None:
            lengths[states[r.business_id]].append(len(r.review))
    assert set(got) == set(lengths)
    for state, values in lengths.items():
        values.sort()
        n = len(values)
        g = got[state]
        assert g.n == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            lo, hi = (q - 0.01) * n, (q + 0.01) * n + 1
            assert any(lo <= r <= hi for r in ranks), (state, q, v)


def test_reviewer_components_match_union_find(spark):
    from revlens.plans import network

    root = data_root("odd")
    got = sorted(tuple(r) for r in network.reviewer_components_at(spark, root).collect())
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = Curated(spark, root).reviews.where("user_id IS NOT NULL").select("user_id", "business_id").collect()
    for r in rows:
        a, b = find(("u", r.user_id)), find(("b", r.business_id))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(lambda: [set(), set(), 0])
    for r in rows:
        g = groups[find(("u", r.user_id))]
        g[0].add(r.user_id)
        g[1].add(r.business_id)
        g[2] += 1
    want = sorted((min(u), len(u), len(b), n) for u, b, n in groups.values())
    assert got == want

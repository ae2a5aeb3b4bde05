"""Analyses of scored reviews against plain-Python counts on a fixed, hand-built set of predictions."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from revlens.plans import deception

SCHEMA = ("review_id string, business_id string, zip_code string, user_id string, review string, "
          "r_stars int, r_date date, prediction double")


@pytest.fixture(scope="module")
def scored(spark):
    # Predictions made up for the test, with null stars, dates and users mixed in.
    rng = random.Random(1)
    rows = []
    for i in range(300):
        rows.append((f"r{i:03d}", rng.choice(["hot"] * 5 + ["b1", "b2", "b3"]), "00001",
                     rng.choice([None, "u1", "u2", "u3", "u4"]), "text", rng.choice([None, 1, 2, 3, 4, 5]),
                     rng.choice([None, dt.date(2015, 3, 1), dt.date(2016, 7, 9), dt.date(2016, 12, 31)]),
                     rng.choice([0.0, 1.0, 1.0])))
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_business_deception_rate(scored):
    rows, df = scored
    got = {r.business_id: (r.n_reviews, r.n_deceptive, r.deceptive_share)
           for r in deception.business_deception_rate(df).collect()}
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        want[r[1]][0] += 1
        want[r[1]][1] += r[7] == 0.0
    assert got == {b: (n, d, d / n) for b, (n, d) in want.items()}


def test_deceptive_vs_genuine(scored):
    rows, df = scored
    got = {tuple(r) for r in deception.deceptive_vs_genuine(df).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        w = want[r[1]]
        w[0] += 1
        w[1] += r[5] is not None and r[5] >= 4 and r[7] == 0.0
        w[2] += r[5] is not None and r[5] <= 2 and r[7] == 1.0
    assert got == {(b, *v) for b, v in want.items()}


def test_genuine_rating_pattern(scored):
    rows, df = scored
    got = {(r.business_id, r.year): r for r in deception.genuine_rating_pattern(df).collect()}
    groups = defaultdict(list)
    for r in rows:
        if r[7] == 1.0 and r[6] is not None:
            groups[(r[1], r[6].year)].append(r[5])
    assert set(got) == set(groups)
    for key, stars in groups.items():
        g = got[key]
        rated = [s for s in stars if s is not None]
        assert g.n_reviews == len(stars)
        assert (g.avg_stars is None and not rated) or math.isclose(g.avg_stars, sum(rated) / len(rated))
        assert [g.n_1, g.n_2, g.n_3, g.n_4, g.n_5] == [stars.count(k) for k in range(1, 6)]


def test_user_deception_rate(scored):
    rows, df = scored
    got = {r.user_id: tuple(r)[1:] for r in deception.user_deception_rate(df).collect()}
    per = defaultdict(list)
    for r in rows:
        if r[3] is not None:
            per[r[3]].append(r)
    want = {}
    for u, rs in per.items():
        if len(rs) >= 3:
            d = sum(r[7] == 0.0 for r in rs)
            want[u] = (len(rs), d, d / len(rs), len({r[1] for r in rs}))
    assert got == want


def test_genuine_star_shift(scored):
    rows, df = scored
    got = {r.business_id: r for r in deception.genuine_star_shift(df).collect()}
    per = defaultdict(list)
    for r in rows:
        if r[5] is not None:
            per[r[1]].append(r)
    assert set(got) == set(per)
    for b, rs in per.items():
        allv = [r[5] for r in rs]
        gen = [r[5] for r in rs if r[7] == 1.0]
        g = got[b]
        assert g.n_rated == len(allv) and g.n_genuine == len(gen)
        assert math.isclose(g.avg_all, sum(allv) / len(allv))
        if gen:
            assert math.isclose(g.shift, sum(gen) / len(gen) - sum(allv) / len(allv), abs_tol=1e-12)
        else:
            assert g.avg_genuine is None and g.shift is None

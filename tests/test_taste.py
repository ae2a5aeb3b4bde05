"""Recommendations, fair stars, copy groups, nearest sites and tuning against plain computations."""

import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from compare import data_root
from revlens.operators.geo import nearest_site
from revlens.operators.numbering import numbered
from revlens.plans import curation, deception, taste, terms
from revlens.plans.inputs import Curated


def reviews_of(spark, rows):
    """Curated reviews (user, restaurant, stars, text) with made-up ids."""
    full = [(f"r{i:05}", b, "89101", u, text, stars, None) for i, (u, b, stars, text) in enumerate(rows)]
    return spark.createDataFrame(full, curation.REVIEW)


def test_recommendations_follow_taste_and_leave_out_what_is_known(spark):
    """Invented reviewers of two tastes; each has reviewed most restaurants, some without stars."""
    rng = random.Random(3)
    rows, seen = [], defaultdict(set)
    for u in range(40):
        for b in rng.sample(range(24), 17):
            stars = None if (u + b) % 19 == 0 else 5 if b % 2 == u % 2 else 1
            rows += [(f"u{u}", f"b{b:02}", stars, "x")] * rng.choice([1, 2])
            seen[f"u{u}"].add(f"b{b:02}")
    rows.append((None, "b00", 5, "x"))
    lists = defaultdict(list)
    for r in taste.restaurant_recommendations(reviews_of(spark, rows), k=10).orderBy("user_id", "rank").collect():
        lists[r.user_id].append(r)
    assert set(lists) == {f"u{u}" for u in range(40)}
    own = 0
    for user, found in lists.items():
        assert [r["rank"] for r in found] == list(range(1, 8))  # only seven of 24 are left
        assert not {r.business_id for r in found} & seen[user] and len({r.business_id for r in found}) == 7
        assert [(-r.score, r.business_id) for r in found] == sorted((-r.score, r.business_id) for r in found)
        left = [b for b in range(24) if f"b{b:02}" not in seen[user] and b % 2 == int(user[1:]) % 2]
        own += {int(r.business_id[1:]) for r in found[:len(left)]} == set(left)
    assert own >= 38


def test_fair_stars_are_the_least_squares_solution(spark):
    rng = np.random.default_rng(2)
    cells = [(u, b) for u in range(25) for b in range(9) if rng.random() < 0.3] + [(99, 99)]
    ratings = [int(np.clip(round(3 + rng.normal() + (b % 3 - 1) + (u % 2)), 1, 5)) for u, b in cells]
    rows = [(f"u{u}", f"b{b}", r, "") for (u, b), r in zip(cells, ratings)]
    users, places = sorted({u for u, _ in cells}), sorted({b for _, b in cells})
    design = np.zeros((len(cells), len(users) + len(places)))
    for i, (u, b) in enumerate(cells):
        design[i, users.index(u)] = design[i, len(users) + places.index(b)] = 1
    mean = np.mean(ratings)
    best = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ (np.array(ratings) - mean))
    found = {r.business_id: r.fair_stars for r in taste.fair_restaurant_stars(reviews_of(spark, rows)).collect()}
    assert found.keys() == {f"b{b}" for b in places}
    assert all(math.isclose(found[f"b{b}"], mean + best[len(users) + i], rel_tol=1e-4) for i, b in enumerate(places))
    assert taste.fair_restaurant_stars(reviews_of(spark, []).limit(0)).isEmpty()


def test_groups_are_connected_near_copies(spark):
    reviews = Curated(spark, data_root("sf0.01")).reviews
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in terms.near_duplicate_reviews(reviews).collect():
        a, b = sorted((top(r.review_id_a), top(r.review_id_b)))
        parent[b] = a
    groups = defaultdict(list)
    for x in list(parent):
        groups[top(x)].append(x)
    about = {r.review_id: r for r in reviews.select("review_id", "user_id", "business_id").collect()}
    want = sorted((x, g, len(m), len({about[y].user_id for y in m} - {None}), len({about[y].business_id for y in m}))
                  for g, m in groups.items() for x in m)
    assert sorted(tuple(r) for r in terms.copied_review_groups(reviews).collect()) == want and want


def test_ten_thousand_copies_are_ten_thousand_rows(spark):
    text = "one two three four five six seven eight nine ten eleven"
    rows = [(f"u{i % 7}", f"b{i % 3}", 5, text.upper() if i % 2 else text) for i in range(10_000)]
    rows += [("u8", None, 1, text + " twelve"), ("u9", "b9", 1, "nothing like it at all here"), (None, "b1", 1, "a b c")]
    found = terms.copied_review_groups(reviews_of(spark, rows))
    assert [tuple(r) for r in found.drop("review_id").distinct().collect()] == [("r00000", 10_001, 8, 3)]
    assert found.count() == 10_001


def test_nearest_sites_equal_a_comparison_of_all(spark):
    rng = random.Random(6)
    spots = [(f"z{i:03}", rng.uniform(-89, 89), rng.uniform(-180, 180), "ab"[i % 2]) for i in range(60)]
    spots += [("y", *spots[0][1:]), ("lone", 10.0, 10.0, "c")]
    points = [(i, rng.uniform(-89, 89), rng.uniform(-180, 180), "abcd"[i % 4]) for i in range(200)] + [(999, *spots[0][1:])]

    def km(p, s):
        a, b = math.radians(p[1]), math.radians(s[1])
        h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(s[2] - p[2]) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    want = {p[0]: min((round(km(p, s), 6), s[0]) for s in spots if s[3] == p[3]) for p in points if p[3] != "d"}
    found = nearest_site(spark.createDataFrame(points, "id long, lat double, lon double, region string"),
                         spark.createDataFrame(spots, "site string, lat double, lon double, region string")).collect()
    assert {r.id: (round(r.distance_km, 6), r.site) for r in found} == want and len(found) == len(want)


def test_numbers_are_dense_and_in_order(spark):
    found = numbered(spark.range(500).select(F.concat(F.lit("k"), F.col("id") % 173).alias("key")), "key", "n").collect()
    assert [r.key for r in sorted(found, key=lambda r: r.n)] == sorted({r.key for r in found})
    assert sorted(r.n for r in found) == list(range(173))


def test_tuning_judges_each_fold_by_a_model_of_the_others(spark, tmp_path):
    """Invented examples: a word tells the label; the class of a fold is missing where all its users are genuine."""
    from revlens.plans.training import split_bucket, train_test_split

    rows = [(i, f"{'bad' if i % 3 == 0 else 'good'} food {i % 5}", float(i % 3 != 0)) for i in range(240)]
    fold = F.floor(split_bucket("user_id") / 10) % 5
    examples = spark.createDataFrame(rows, "user_id long, text string, label double").withColumn("date", F.current_date())
    split = train_test_split(examples).where((fold != 2) | (F.col("label") == 1.0))
    found = deception.tune(split, str(tmp_path / "model"), penalties=(0.0, 0.1)).collect()
    assert [(r.reg_param, r.n_folds, r.mean_auc, r.chosen) for r in found] == [(0.0, 4, 1.0, False), (0.1, 4, 1.0, True)]
    assert deception.load_model(str(tmp_path / "model")).stages[-1].getRegParam() == 0.1


def test_risk_profile_and_dashboard_cover_every_review(spark, tmp_path):
    root = data_root("sf0.01")
    scored = deception.scored_reviews(spark, root).drop("review").collect()
    wide = deception.dashboard_extract_at(spark, root, str(tmp_path / "wide"))
    names = {r.b_id: (r.name or None, r.b_stars) for r in Curated(spark, root).business.collect()}
    assert sorted(r.review_id for r in wide.collect()) == sorted(r.review_id for r in scored)
    assert all((r.name, r.b_stars) == names[r.business_id] for r in wide.collect())
    profile = {r.user_id: r for r in deception.reviewer_risk_profile_at(spark, root).collect()}
    flagged = defaultdict(int)
    for r in scored:
        flagged[r.user_id] += r.prediction == 0.0
    assert {u: n for u, n in flagged.items() if u} == {u: r.n_deceptive for u, r in profile.items()}
    signs = ("n_deceptive", "n_burst_days", "n_copied", "n_repeat_restaurants")
    assert all(r.n_signs == sum(r[s] > 0 for s in signs) for r in profile.values())
    assert sum(r.n_copied for r in profile.values()) > 0

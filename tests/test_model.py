"""The deception model: fit, save and load, probabilities, batch independence, export round trip."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from revlens.plans import deception, terms

# Invented review texts for a separable toy corpus.
GENUINE_WORDS = ["tasty", "fresh", "friendly", "cozy", "crispy"]
FAKE_WORDS = ["best", "ever", "amazing", "perfect", "unbelievable"]


def corpus(spark, n=60):
    rows = []
    for i in range(n):
        words = GENUINE_WORDS if i % 2 else FAKE_WORDS
        text = " ".join(words[j % 5] for j in range(i % 3, i % 3 + 4)) + ", ok"
        rows.append((i, text, 1.0 if i % 2 else 0.0, "train" if i % 5 else "test"))
    return spark.createDataFrame(rows, "user_id long, text string, label double, split string")


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    split = corpus(spark)
    path = str(tmp_path_factory.mktemp("model") / "m")
    model = deception.train(split, path)
    return split, path, model


def test_separable_corpus_is_learned(fitted):
    split, path, model = fitted
    preds = deception.test_predictions(model, split).collect()
    assert all(r.prediction == r.label for r in preds)
    assert all(0.0 <= r.probability <= 1.0 for r in preds)
    ev = deception.evaluate(deception.test_predictions(model, split), 48).first()
    assert ev.n_test == 12 and ev.auc == 1.0 and ev.accuracy == 1.0
    one_class = deception.test_predictions(model, split).where("label = 0.0")
    assert deception.evaluate(one_class, 48).first().auc is None


def test_save_load_gives_the_same_scores_and_probabilities_follow_coefficients(spark, fitted):
    split, path, model = fitted
    loaded = deception.load_model(path)
    a = {r.user_id: r.probability for r in deception.test_predictions(model, split).collect()}
    b = {r.user_id: r.probability for r in deception.test_predictions(loaded, split).collect()}
    assert a == b
    lr = loaded.stages[-1]
    coef, icpt = lr.coefficients.toArray(), lr.intercept
    feats = loaded.transform(split.where("split = 'test'")).select("user_id", "features").collect()
    for r in feats:
        z = float(np.dot(coef, r.features.toArray()) + icpt)
        assert math.isclose(1 / (1 + math.exp(-z)), a[r.user_id], rel_tol=1e-9, abs_tol=1e-12)


def test_score_depends_only_on_own_text(spark, fitted):
    _, _, model = fitted
    base = [("r1", "b", "z", "u", "tasty fresh cozy", 5, None), ("r2", "b", "z", "u", None, 1, None),
            ("r3", "b", "z", "u", "best ever perfect!!", 4, None), ("r4", "b", "z", "u", "", 3, None)]
    schema = "review_id string, business_id string, zip_code string, user_id string, review string, " \
             "r_stars int, r_date date"
    together = {r.review_id: r.prediction for r in
                deception.score_reviews(spark.createDataFrame(base, schema).repartition(3), model).collect()}
    for row in base:
        alone = deception.score_reviews(spark.createDataFrame([row], schema), model).first()
        assert alone.prediction == together[row[0]]
    scored = {r.review_id: r.review for r in deception.score_reviews(spark.createDataFrame(base, schema), model)
              .collect()}
    assert scored["r2"] is None and scored["r3"] == "best ever perfect" and scored["r4"] == ""


def test_export_round_trip(spark, fitted, tmp_path):
    _, _, model = fitted
    # Made-up texts with quotes, separators and line breaks.
    rows = [("r1", "b", "0042", "u", 'said "wow", really', 5, None), ("r2", "b", "0042", None, None, None, None),
            ("r3", "b", "0042", "u", "", 2, None), ("r4", "b", "0042", "u", "  spaced  ", 3, None)]
    schema = "review_id string, business_id string, zip_code string, user_id string, review string, " \
             "r_stars int, r_date date"
    scored = spark.createDataFrame(rows, schema).withColumn("prediction", F.lit(1.0))
    out = str(tmp_path / "csv")
    deception.export_csv(scored, out)
    deception.export_csv(scored, out)
    back = sorted(tuple(r) for r in deception.read_export(spark, out).collect())
    assert back == sorted(tuple(r) for r in scored.collect())


def test_hashed_tfidf_agrees_with_plain_tfidf(spark):
    docs = [(f"r{i}", " ".join(["alpha"] * (i % 3 + 1) + ["beta"] + (["gamma"] if i % 2 else []))) for i in range(12)]
    reviews = spark.createDataFrame(docs, "review_id string, review string")
    hashed = {r.review_id: r.features for r in deception.hashed_tfidf(reviews).collect()}
    plain = terms.tfidf_terms(reviews).collect()
    tf = HashingTF(numFeatures=65536)
    buckets = {t: tf.indexOf(t) for t in ("alpha", "beta", "gamma")}
    assert len(set(buckets.values())) == 3
    for r in plain:
        assert math.isclose(hashed[r.review_id][buckets[r.term]], r.tfidf, rel_tol=1e-9, abs_tol=1e-12)


def test_no_python_evaluation_in_scoring_plan(spark, fitted):
    _, _, model = fitted
    reviews = spark.createDataFrame([("r1", "b", "z", "u", "tasty", 5, None)],
                                    "review_id string, business_id string, zip_code string, user_id string, "
                                    "review string, r_stars int, r_date date")
    plan = deception.score_reviews(reviews, model)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Join" not in plan


def test_few_gradients_reach_the_driver(spark, monkeypatch):
    """A fit over many nearly empty partitions would send a gradient for each of many to Spark's driver, at every step."""
    seen = []

    class Fit:
        def fit(self, rows):
            seen.append((rows.count(), rows.rdd.getNumPartitions()))

    monkeypatch.setattr(deception, "deception_pipeline", lambda **_: Fit())
    deception.fit_model(corpus(spark).repartition(40))
    assert seen == [(120, 1)]
    monkeypatch.undo()
    assert deception.deception_pipeline().getStages()[-1].getAggregationDepth() > 2

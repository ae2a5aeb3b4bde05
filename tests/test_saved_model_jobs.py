"""Scheduled runs and the choice of reviews to label, with a stand-in model that reads its probability from the text."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import functions as F

from revlens.operators.keyed import latest_by_key
from revlens.plans import curation, deception, delivered, scheduled
from test_delivered import delivery_lines, listing, review


@pytest.fixture(scope="module")
def model(spark):
    """Gives a text the probability of being genuine that its first number states in percent."""
    percent = "coalesce(try_cast(regexp_extract(text, '([0-9]+)', 1) AS double), 0D) / 100"
    return PipelineModel([
        SQLTransformer(statement=f"SELECT *, 1 - {percent} AS p_0, {percent} AS p_1, IF({percent} > 0.5, 1D, 0D) AS prediction FROM __THIS__"),
        VectorAssembler(inputCols=["p_0", "p_1"], outputCol="probability")])


STORY = [  # reviews that wait for a listing, change, leave with their restaurant and come back; made up for the test
    (0, "review", review("r1", "b1", "10 a")), (0, "review", review("r2", "b2", "90 b")), (0, "business", listing("b1")), (0, "user", "cut o"),
    (1, "business", listing("b2")), (1, "review", review("r1", "b1", "80 c")), (1, "review", review("r3", "b1", "20 d")),
    (2, "business", listing("b1", is_open=0)), (2, "review", review("r2", "b2", "90 b"))]
REPORTS = [(4, 1, 1, 0, 0, 1, 1), (3, 0, 2, 1, 0, 3, 1), (2, 0, 0, 0, 2, 1, 0)]


def test_runs_report_changes_and_keep_the_scores_of_one_whole_run(spark, model, tmp_path, monkeypatch):
    lines = delivery_lines(spark, STORY)
    income = spark.createDataFrame([("89101", "nv", "clark", 1)], curation.INCOME)
    month = (F.split("file", "/")[0]).cast("int")
    folder = str(tmp_path / "runs")
    # The second run stops before it has exported its scores, and is started again.
    export = deception.export_csv
    for step, want in enumerate(REPORTS):
        new = lines.where(month == step)
        if step == 1:
            monkeypatch.setattr(deception, "export_csv", None)
            with pytest.raises(TypeError):
                scheduled.run(new, income, model, folder, step)
            monkeypatch.setattr(deception, "export_csv", export)
        assert [tuple(r) for r in scheduled.run(new, income, model, folder, step).collect()] == [want]
        if step:
            whole = delivered.curate_lines(lines.where(month <= step), income, str(tmp_path / f"whole-{step}"))["review"]
            assert sorted(deception.read_export(spark, f"{folder}/export").collect()) == sorted(deception.score_reviews(whole, model).collect())


def test_runs_follow_calendar_quarters(spark, model, tmp_path, monkeypatch):
    # Months of 30 days from New Year's Day: the fourth delivery comes at midnight of 1 April.
    delivery_lines(spark, [(0, "business", listing("b1")), (0, "review", review("r1", "b1", "10 a")), (2, "review", "junk"),
                           (3, "review", review("r1", "b1", "90 b"))]).write.parquet(str(tmp_path / "delivery_lines.parquet"))
    income = spark.createDataFrame([("89101", "nv", "clark", 1)], curation.INCOME)
    monkeypatch.setattr(scheduled, "income_of", lambda *_: income)
    monkeypatch.setattr(deception, "trained_model_path", lambda *_: None)
    monkeypatch.setattr(deception, "load_model", lambda _: model)
    assert sorted(tuple(r) for r in scheduled.scheduled_runs_at(spark, str(tmp_path)).collect()) == [
        (dt.date(2017, 1, 1), 3, 1, 1, 0, 0, 1, 1), (dt.date(2017, 4, 1), 1, 0, 0, 1, 0, 1, 0)]


def test_a_run_from_files_takes_the_last_line_of_each_review(spark, model, tmp_path):
    files = {"business": [listing("b1")], "user": [], "review": [review("r1", "b1", f"{n} a") for n in range(60, 10, -1)] + ["junk"]}
    for name, content in files.items():
        (tmp_path / name).write_text("\n".join(content))
    income = spark.createDataFrame([("89101", "nv", "clark", 1)], curation.INCOME)
    report = scheduled.run_files(spark, *[str(tmp_path / n) for n in files], income, model, str(tmp_path / "runs"), 1)
    assert [tuple(r) for r in report.collect()] == [(52, 1, 1, 0, 0, 1, 1)]
    assert [r["review"] for r in scheduled.read_scored(scheduled.scored_table(spark, str(tmp_path / "runs"))).collect()] == ["11 a"]


def test_reviews_to_label_are_the_least_sure_of_their_copies(spark, model):
    same = "the very same long text about noodles"
    texts = {"a": "52 Hm", "b": "52, hm", "c": "52 hm", "d": f"40 {same} soup and rice", "e": f"45 {same} soup and rice", "f": "?!", "g": None,
             "h": "no number", "i": "48 other"}
    # "b" keeps its comma, so it is no copy of "a" and "c"; "d" and "e" share 10 of 12 words, so neither are they.
    copies = {"x1": "60 one two three four five six", "x2": "six five four three two one 60!"}
    rows = [(k, "b1", "z", "u", v, None, dt.date(2017, 1, 1)) for k, v in (texts | copies).items()]
    found = deception.reviews_to_label(spark.createDataFrame(rows, curation.REVIEW), model, 6).orderBy("rank").collect()
    assert [(r["rank"], r["review_id"]) for r in found] == list(enumerate(["a", "b", "i", "e", "d", "x1"], 1))
    assert found[0]["review"] == "52 Hm" and found[0]["probability"] == 0.52


def test_only_reviews_to_label_are_read_for_their_texts(spark, model):
    rows = [(f"r{i}", "b1", "z", "u", f"{50 + i} word", None, dt.date(2017, 1, 1)) for i in range(9)]
    current = latest_by_key(spark.createDataFrame(rows, curation.REVIEW), "review_id", ["r_date"])
    found = deception.reviews_to_label(current, model, 2)
    assert sorted(r["review_id"] for r in found.collect()) == ["r0", "r1"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert " IN (r" in plan.split("Window")[-1]

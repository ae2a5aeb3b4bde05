"""Physical plans of every batch analysis: no cartesian products, nested-loop joins or Python evaluation."""

import pytest

from compare import data_root
from revlens.plans import deception, network, quality, ratings, reviewers, tables, terms, training
from revlens.plans.inputs import Curated
from revlens.sources import lines

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [getattr(m, n) for m in (tables, ratings, reviewers, quality, terms, training, network, deception)
        for n in dir(m) if n.endswith("_at") and callable(getattr(m, n))
        and n not in ("curate_all_at", "resume_curation_at", "latest_business_listings_at", "latest_reviews_at",
                      "train_deception_model_at", "score_reviews_at", "deception_model_eval_at",
                      "reviewer_trust_scores_at", "reviewer_components_at")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_forbidden_operators(spark, job):
    plan = plan_text(job(spark, data_root("sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, op


@pytest.mark.parametrize("name", ["income", "income_first_word", "business", "users", "reviews"])
def test_plan_of_written_tables(spark, name):
    plan = plan_text(getattr(Curated(spark, data_root("sf0.01")), name))
    assert not [op for op in FORBIDDEN if op in plan]


def test_plan_of_quarantined_rows(spark):
    raw = Curated(spark, data_root("sf0.01")).raw
    lined = training.Training(spark, data_root("sf0.01"))
    for rejects in (quality.review_rejects(raw.review_raw, raw.biz_raw, raw.member_raw),
                    lines.line_rejects(lined.label_lines, lined.content_lines)):
        assert not [op for op in FORBIDDEN if op in plan_text(rejects)]


def test_reviews_are_scanned_once_for_reference_checks(spark):
    plan = plan_text(quality.referential_integrity_at(spark, data_root("sf0.01")))
    assert plan.count("review_raw.parquet") == 1


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(ratings.monthly_review_volume_at(spark, data_root("sf0.01")))
    review_scan = [line for line in plan.split("\n") if "review_raw" in line]
    assert review_scan and all("text" not in line for line in review_scan)

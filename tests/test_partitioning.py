"""Results do not depend on how Spark partitions the work."""

import pytest

from compare import data_root, normalised
from revlens.plans import ratings, reviewers, tables, terms, training

JOBS = [tables.curate_reviews_at, terms.top_terms_all_at, terms.near_duplicate_reviews_at,
        reviewers.user_rating_bias_at, ratings.rolling_business_rating_at, training.training_examples_at,
        tables.latest_reviews_at]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_with_other_partition_counts(spark, job):
    root = data_root("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalised(job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and results[0]

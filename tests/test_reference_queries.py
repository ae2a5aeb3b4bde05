"""Each analysis against its reference query in DuckDB, over the sf0.01 and odd landing tables."""

import pytest

from compare import assert_same, data_root
from revlens.plans import deception, quality, ratings, reviewers, tables, taste, terms, training

CASES = {
    "curate_income": (tables.curate_income_at, tables.CURATE_INCOME_SQL),
    "curate_income_first_word": (tables.curate_income_first_word_at, tables.CURATE_INCOME_FIRST_WORD_SQL),
    "curate_business": (tables.curate_business_at, tables.CURATE_BUSINESS_SQL),
    "curate_users": (tables.curate_users_at, tables.CURATE_USERS_SQL),
    "curate_reviews": (tables.curate_reviews_at, tables.CURATE_REVIEWS_SQL),
    "latest_business_listings": (tables.latest_business_listings_at, tables.LATEST_BUSINESS_LISTINGS_SQL),
    "latest_reviews": (tables.latest_reviews_at, tables.LATEST_REVIEWS_SQL),
    "curate_all": (tables.curate_all_at, tables.CURATE_ALL_SQL),
    "resume_curation": (tables.resume_curation_at, tables.CURATE_REVIEWS_SQL),
    "rating_pattern_successful": (ratings.rating_pattern_successful_at, ratings.RATING_PATTERN_SUCCESSFUL_SQL),
    "ratings_by_income_band": (ratings.ratings_by_income_band_at, ratings.RATINGS_BY_INCOME_BAND_SQL),
    "ratings_by_price_range": (ratings.ratings_by_price_range_at, ratings.RATINGS_BY_PRICE_RANGE_SQL),
    "ratings_by_state_year": (ratings.ratings_by_state_year_at, ratings.RATINGS_BY_STATE_YEAR_SQL),
    "business_star_gap": (ratings.business_star_gap_at, ratings.BUSINESS_STAR_GAP_SQL),
    "city_top_restaurants": (ratings.city_top_restaurants_at, ratings.CITY_TOP_RESTAURANTS_SQL),
    "category_breakdown": (ratings.category_breakdown_at, ratings.CATEGORY_BREAKDOWN_SQL),
    "monthly_review_volume": (ratings.monthly_review_volume_at, ratings.MONTHLY_REVIEW_VOLUME_SQL),
    "rolling_business_rating": (ratings.rolling_business_rating_at, ratings.ROLLING_BUSINESS_RATING_SQL),
    "first_reviews": (ratings.first_reviews_at, ratings.FIRST_REVIEWS_SQL),
    "income_rating_correlation": (ratings.income_rating_correlation_at, ratings.INCOME_RATING_CORRELATION_SQL),
    "user_activity": (reviewers.user_activity_at, reviewers.USER_ACTIVITY_SQL),
    "user_cohorts": (reviewers.user_cohorts_at, reviewers.USER_COHORTS_SQL),
    "user_rating_bias": (reviewers.user_rating_bias_at, reviewers.USER_RATING_BIAS_SQL),
    "same_day_reviewers": (reviewers.same_day_reviewers_at, reviewers.SAME_DAY_REVIEWERS_SQL),
    "repeat_reviewers": (reviewers.repeat_reviewers_at, reviewers.REPEAT_REVIEWERS_SQL),
    "review_bursts": (reviewers.review_bursts_at, reviewers.REVIEW_BURSTS_SQL),
    "reviewer_overlap": (reviewers.reviewer_overlap_at, reviewers.REVIEWER_OVERLAP_SQL),
    "review_rejects": (quality.review_rejects_at, quality.REVIEW_REJECTS_SQL),
    "business_drop_reasons": (quality.business_drop_reasons_at, quality.BUSINESS_DROP_REASONS_SQL),
    "referential_integrity": (quality.referential_integrity_at, quality.REFERENTIAL_INTEGRITY_SQL),
    "duplicate_deliveries": (quality.duplicate_deliveries_at, quality.DUPLICATE_DELIVERIES_SQL),
    "review_change_log": (quality.review_change_log_at, quality.REVIEW_CHANGE_LOG_SQL),
    "late_arrivals": (quality.late_arrivals_at, quality.LATE_ARRIVALS_SQL),
    "profile_count_drift": (quality.profile_count_drift_at, quality.PROFILE_COUNT_DRIFT_SQL),
    "unmatched_restaurant_zips": (quality.unmatched_restaurant_zips_at, quality.UNMATCHED_RESTAURANT_ZIPS_SQL),
    "county_income_collisions": (quality.county_income_collisions_at, quality.COUNTY_INCOME_COLLISIONS_SQL),
    "parse_label_lines": (training.parse_label_lines_at, training.PARSE_LABEL_LINES_SQL),
    "parse_content_lines": (training.parse_content_lines_at, training.PARSE_CONTENT_LINES_SQL),
    "parse_lemma_dictionary": (training.parse_lemma_dictionary_at, training.PARSE_LEMMA_DICTIONARY_SQL),
    "lemma_conflicts": (training.lemma_conflicts_at, training.LEMMA_CONFLICTS_SQL),
    "training_line_rejects": (training.training_line_rejects_at, training.TRAINING_LINE_REJECTS_SQL),
    "training_examples": (training.training_examples_at, training.TRAINING_EXAMPLES_SQL),
    "training_examples_by_product": (training.training_examples_by_product_at,
                                     training.TRAINING_EXAMPLES_BY_PRODUCT_SQL),
    "train_test_split": (training.train_test_split_at, training.TRAIN_TEST_SPLIT_SQL),
    "oversample_train": (training.oversample_train_at, training.OVERSAMPLE_TRAIN_SQL),
    "label_join_conflicts": (training.label_join_conflicts_at, training.LABEL_JOIN_CONFLICTS_SQL),
    "label_rating_profile": (training.label_rating_profile_at, training.LABEL_RATING_PROFILE_SQL),
    "clean_review_text": (terms.clean_review_text_at, terms.CLEAN_REVIEW_TEXT_SQL),
    "tokenize_reviews": (terms.tokenize_reviews_at, terms.TOKENIZE_REVIEWS_SQL),
    "tfidf_terms": (terms.tfidf_terms_at, terms.TFIDF_TERMS_SQL),
    "business_corpus": (terms.business_corpus_at, terms.BUSINESS_CORPUS_SQL),
    "term_counts_all": (terms.term_counts_all_at, terms.TERM_COUNTS_ALL_SQL),
    "top_terms_all": (terms.top_terms_all_at, terms.TOP_TERMS_ALL_SQL),
    "top_terms_business": (terms.top_terms_business_at, terms.TOP_TERMS_BUSINESS_SQL),
    "lemmatize_terms": (terms.lemmatize_terms_at, terms.LEMMATIZE_TERMS_SQL),
    "top_terms_by_state": (terms.top_terms_by_state_at, terms.TOP_TERMS_BY_STATE_SQL),
    "approx_top_terms": (terms.approx_top_terms_at, terms.APPROX_TOP_TERMS_SQL),
    "deceptive_terms": (deception.deceptive_terms_at, deception.DECEPTIVE_TERMS_SQL),
    "rating_turning_points": (taste.rating_turning_points_at, taste.RATING_TURNING_POINTS_SQL),
    "repair_restaurant_zips": (quality.repair_restaurant_zips_at, quality.REPAIR_RESTAURANT_ZIPS_SQL),
    "near_duplicate_reviews": (terms.near_duplicate_reviews_at, terms.NEAR_DUPLICATE_REVIEWS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


def test_event_times_do_not_depend_on_session_time_zone(spark):
    root = data_root("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lags = sorted((r.review_id, r.lag_days) for r in quality.late_arrivals_at(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = sorted((r.review_id, r.lag_days) for r in quality.late_arrivals_at(spark, root).collect())
    assert lags == utc and lags

"""Curation jobs over a folder of landing tables, and their reference queries.

Each curated table is written as a keyed table in a fresh folder under the
session's work folder and read back. ``curate_all_at`` writes all four to one
folder; ``resume_curation_at`` curates reviews in two runs cut
by delivery time, the second resuming from the progress the first recorded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from revlens.plans import curation
from revlens.plans.inputs import Curated, curated_sql
from revlens.session import fresh_dir
from revlens.sources.tables import save_table

CURATE_INCOME_SQL = curated_sql("SELECT * FROM income")
CURATE_INCOME_FIRST_WORD_SQL = curated_sql("SELECT * FROM income_first_word")
CURATE_BUSINESS_SQL = curated_sql("SELECT * FROM business")
CURATE_USERS_SQL = curated_sql("SELECT * FROM users")
CURATE_REVIEWS_SQL = curated_sql("SELECT * FROM reviews")
LATEST_BUSINESS_LISTINGS_SQL = curated_sql("SELECT * FROM biz_latest")
LATEST_REVIEWS_SQL = curated_sql("SELECT * FROM review_latest")
CURATE_ALL_SQL = curated_sql("""
SELECT 'business' AS table_name, count(*) AS n_rows FROM business
UNION ALL SELECT 'user', count(*) FROM users
UNION ALL SELECT 'review', count(*) FROM reviews
UNION ALL SELECT 'income', count(*) FROM income
""")

# Default cut between the two runs of the resumed curation.
RESUME_CUT = datetime(2016, 1, 1)


def keyed(df: DataFrame, name: str, key: str) -> DataFrame:
    """Write ``df``, one row per ``key``, as a new keyed table and read it back."""
    return save_table(df, fresh_dir(df.sparkSession, name), key)


def curate_income_at(spark: SparkSession, root: str) -> DataFrame:
    return keyed(Curated(spark, root).income, "income", "zip_code")


def curate_income_first_word_at(spark: SparkSession, root: str) -> DataFrame:
    return keyed(Curated(spark, root).income_first_word, "income-first-word", "zip_code")


def curate_business_at(spark: SparkSession, root: str) -> DataFrame:
    return keyed(Curated(spark, root).business, "business", "b_id")


def curate_users_at(spark: SparkSession, root: str) -> DataFrame:
    return keyed(Curated(spark, root).users, "user", "user_id")


def curate_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    return keyed(Curated(spark, root).reviews, "review", "review_id")


def latest_business_listings_at(spark: SparkSession, root: str) -> DataFrame:
    """Merge all listing deliveries into a keyed listings table and read it back."""
    return keyed(Curated(spark, root).latest_listings, "listings", "business_id")


def latest_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    """Merge all review deliveries into a keyed review table and read it back."""
    return keyed(Curated(spark, root).latest_reviews, "latest-reviews", "review_id")


def curate_all_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole curation into ``out`` (a fresh work folder by default)."""
    c = Curated(spark, root)
    out = out or fresh_dir(spark, "curated")
    return curation.run_curation(spark, c.raw.biz_raw, c.raw.member_raw, c.raw.review_raw,
                                 c.raw.county_income_raw, c.raw.zip_county_raw, out)


def resume_curation_at(spark: SparkSession, root: str, cut: datetime = RESUME_CUT,
                       out: str | None = None) -> DataFrame:
    """Curate reviews up to ``cut``, stop, then resume from the recorded progress."""
    c = Curated(spark, root)
    out = out or fresh_dir(spark, "resumed")
    business, income = c.business, c.income
    curation.curate_reviews_incremental(spark, c.raw.review_raw, business, income,
                                        curation.review_table(spark, out), until=cut)
    # The second run opens the table anew and knows nothing but what its folder holds.
    table = curation.review_table(spark, out)
    curation.curate_reviews_incremental(spark, c.raw.review_raw, business, income, table)
    return curation.read_reviews(table)

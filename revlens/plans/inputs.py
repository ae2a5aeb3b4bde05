"""Curated inputs derived from one folder of landing tables.

``Curated(spark, root)`` builds the curated business, user, review and income
tables from the landing tables under ``root`` as lazy DataFrames, so any
analysis composes them into one Catalyst plan. Nothing is computed until an
action runs, and each property builds the same plan every time it is used.
"""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from revlens.plans import curation
from revlens.sources.raw import Landing

CURATED_TABLES_SQL = (Path(__file__).with_name("curated_tables.sql")).read_text()


def curated_sql(select: str) -> str:
    """A reference query: the curated-table CTEs followed by ``select``."""
    return CURATED_TABLES_SQL.rstrip() + "\n" + select.strip() + "\n"


class Curated:
    """Landing tables under ``root`` and the curated tables built from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = Landing(spark, root)

    @cached_property
    def income(self) -> DataFrame:
        return curation.curate_income(self.raw.county_income_raw, self.raw.zip_county_raw)

    @cached_property
    def income_first_word(self) -> DataFrame:
        return curation.curate_income(self.raw.county_income_raw, self.raw.zip_county_raw,
                                      county_match="first_word")

    @cached_property
    def business(self) -> DataFrame:
        return curation.curate_business(self.raw.biz_raw)

    @cached_property
    def users(self) -> DataFrame:
        return curation.curate_users(self.raw.member_raw)

    @cached_property
    def reviews(self) -> DataFrame:
        return curation.curate_reviews(self.raw.review_raw, self.business, self.income)

    @cached_property
    def latest_reviews(self) -> DataFrame:
        return curation.latest_reviews(self.raw.review_raw)

    @cached_property
    def latest_listings(self) -> DataFrame:
        return curation.latest_listings(self.raw.biz_raw)

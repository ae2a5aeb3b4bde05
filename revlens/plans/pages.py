"""Restaurant pages for a web front end: one nested JSON record for each curated restaurant.

A page holds lists, but each is short whatever the number of reviews: a row
for each calendar year, and the most frequent terms. They are gathered from
finished aggregates, never from reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans import deception, ratings, terms
from revlens.plans.inputs import Curated
from revlens.session import fresh_dir
from revlens.sources import lines

_YEARS = ("array<struct<year:int,n_reviews:bigint,avg_stars:double,n_1:bigint,n_2:bigint,n_3:bigint,n_4:bigint,"
          "n_5:bigint>>")
PAGE_SCHEMA = ("business_id string, name string, city string, state string, categories string, pricerange int, b_stars float, "
               f"n_reviews bigint, n_high_deceptive bigint, n_low_genuine bigint, years {_YEARS}, genuine_years {_YEARS}, "
               "terms array<struct<rank:int,term:string,n:bigint,weight:double>>")


def listed(rows: DataFrame, name: str) -> DataFrame:
    """All rows of a restaurant as one list of structs, ordered by their first column."""
    entry = F.struct(*[c for c in rows.columns if c != "business_id"])
    return rows.groupBy("business_id").agg(F.array_sort(F.collect_list(entry)).alias(name))


def restaurant_pages(business: DataFrame, scored: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One page for each curated restaurant, also for those without reviews, whose lists are empty and counts 0.

    ``scored`` holds every curated review with its cleaned text and prediction.
    """
    lists = {"years": ratings.yearly_pattern(scored), "genuine_years": deception.genuine_rating_pattern(scored),
             "terms": terms.top_terms(terms.term_counts(scored, dictionary))}
    pages = business.withColumnRenamed("b_id", "business_id").join(deception.deceptive_vs_genuine(scored), "business_id", "left")
    for name, rows in lists.items():
        pages = pages.join(listed(rows, name), "business_id", "left").withColumn(name, F.coalesce(name, F.array()))
    return pages.fillna(0, ["n_reviews", "n_high_deceptive", "n_low_genuine"]).select(
        "business_id", "name", "city", "state", "categories", "pricerange", "b_stars", "n_reviews", "n_high_deceptive",
        "n_low_genuine", *lists)


def write_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write pages as text, one JSON object a line, in place of earlier ones, and read them back."""
    pages.write.mode("overwrite").json(path)
    return pages.sparkSession.read.schema(PAGE_SCHEMA).json(path)


def restaurant_pages_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the curated reviews once, store them, and build every page from the stored rows."""
    c, kept = Curated(spark, root), fresh_dir(spark, "scored-for-pages")
    deception.scored_reviews(spark, root).write.parquet(kept)
    scored = spark.read.schema(deception.SCORED_SCHEMA).parquet(kept)
    return write_pages(restaurant_pages(c.business, scored, lines.parse_lemma_lines(c.raw.lemma_lines)),
                       out or fresh_dir(spark, "pages"))

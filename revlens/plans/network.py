"""Reviewer-restaurant graph analyses and the restaurant proximity join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.geo import pairs_within
from revlens.operators.graph import connected_components, hits_hubs
from revlens.plans.inputs import Curated, curated_sql
from revlens.session import work_dir

# Node ids of the review graph: users sort before businesses, so a component's
# smallest node is its smallest user.
USER_NODE = "0"
BUSINESS_NODE = "1"


def reviewer_components(reviews: DataFrame) -> DataFrame:
    """Connected groups of reviewers and restaurants linked by curated reviews.

    component is the smallest user_id of the group; n_reviews counts the
    curated reviews on its edges.
    """
    linked = reviews.where(F.col("user_id").isNotNull()).select("review_id", "user_id", "business_id")
    edges = linked.select(F.concat(F.lit(USER_NODE), "user_id").alias("src"),
                          F.concat(F.lit(BUSINESS_NODE), "business_id").alias("dst")).distinct()
    labels = connected_components(edges)
    users = labels.where(F.col("node").startswith(USER_NODE)).select(
        F.expr("substr(node, 2)").alias("user_id"), F.expr("substr(component, 2)").alias("component"))
    return (linked.join(users, "user_id").groupBy("component").agg(
        F.countDistinct("user_id").alias("n_users"), F.countDistinct("business_id").alias("n_businesses"),
        F.count(F.lit(1)).alias("n_reviews")))


def reviewer_trust_scores(reviews: DataFrame, rounds: int = 50) -> DataFrame:
    """HITS hub score of every reviewer after ``rounds`` rounds, with their distinct restaurants."""
    # Stored, because both the scores and the number of restaurants are made from them.
    work_dir(reviews.sparkSession)
    edges = reviews.where(F.col("user_id").isNotNull()).select("user_id", "business_id").distinct().checkpoint()
    hubs = hits_hubs(edges, hub="user_id", authority="business_id", rounds=rounds)
    degree = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_businesses"))
    return hubs.join(degree, "user_id").select("user_id", F.col("score").alias("hub"), "n_businesses")


def restaurants_nearby(business: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Pairs of curated restaurants within ``radius_km`` (haversine on a 6,371 km sphere)."""
    located = business.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                             & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    pairs = pairs_within(located, "b_id", "latitude", "longitude", radius_km, carry=("city",))
    return pairs.select(F.col("id_a").alias("b_id_a"), F.col("id_b").alias("b_id_b"), "distance_km",
                        F.coalesce(F.col("city_a") == F.col("city_b"), F.lit(False)).alias("same_city"))


RESTAURANTS_NEARBY_SQL = curated_sql("""
, located AS (
  SELECT b_id, city, latitude, longitude FROM business
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
), pairs AS (
  SELECT a.b_id AS b_id_a, b.b_id AS b_id_b,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km,
         coalesce(a.city = b.city, false) AS same_city
  FROM located a JOIN located b ON a.b_id < b.b_id
)
SELECT * FROM pairs WHERE distance_km <= 1.0
""")


# -- runners -------------------------------------------------------------------
def reviewer_components_at(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_components(Curated(spark, root).reviews)


def reviewer_trust_scores_at(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_trust_scores(Curated(spark, root).reviews)


def restaurants_nearby_at(spark: SparkSession, root: str) -> DataFrame:
    return restaurants_nearby(Curated(spark, root).business)

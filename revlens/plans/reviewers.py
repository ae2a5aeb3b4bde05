"""Reviewer analytics over curated users and reviews: activity, cohorts, bias, bursts, repeats, overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.plans.inputs import Curated, curated_sql


def user_activity(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per curated user: review volume, date span, mean stars given and restaurants reviewed."""
    per_user = (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.min("r_date").alias("first_date"),
        F.max("r_date").alias("last_date"), F.avg("r_stars").alias("avg_given"),
        F.countDistinct("business_id").alias("n_businesses")))
    return (users.select("user_id").join(per_user, "user_id", "left")
            .select("user_id", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "first_date",
                    "last_date", "avg_given", "n_businesses"))


USER_ACTIVITY_SQL = curated_sql("""
SELECT u.user_id, count(r.review_id) AS n_reviews, min(r.r_date) AS first_date, max(r.r_date) AS last_date,
       avg(r.r_stars) AS avg_given,
       CASE WHEN count(r.review_id) > 0 THEN count(DISTINCT r.business_id) END AS n_businesses
FROM users u LEFT JOIN reviews r ON r.user_id = u.user_id
GROUP BY u.user_id
""")


def user_cohorts(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Users by year joined: how many, how many wrote curated reviews, mean profile stars."""
    writers = reviews.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    flagged = users.join(writers.withColumn("active", F.lit(1)), "user_id", "left")
    return flagged.groupBy(F.year("member_since").alias("cohort")).agg(
        F.count(F.lit(1)).alias("n_users"), F.count("active").alias("n_active"),
        F.avg("average_stars").alias("avg_profile_stars"))


USER_COHORTS_SQL = curated_sql("""
SELECT CAST(year(member_since) AS INTEGER) AS cohort, count(*) AS n_users,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM reviews WHERE user_id IS NOT NULL)) AS n_active,
       avg(average_stars) AS avg_profile_stars
FROM users GROUP BY 1
""")


def user_rating_bias(reviews: DataFrame, min_rated: int = 3) -> DataFrame:
    """Mean of (stars given - restaurant's mean stars) for users with at least ``min_rated`` ratings."""
    rated = reviews.where(F.col("r_stars").isNotNull())
    means = rated.groupBy("business_id").agg(F.avg("r_stars").alias("b_mean"))
    return (rated.where(F.col("user_id").isNotNull()).join(means, "business_id")
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rated"),
                                    F.avg(F.col("r_stars") - F.col("b_mean")).alias("bias"))
            .where(F.col("n_rated") >= min_rated))


USER_RATING_BIAS_SQL = curated_sql("""
, rated AS (SELECT * FROM reviews WHERE r_stars IS NOT NULL),
  means AS (SELECT business_id, avg(r_stars) AS b_mean FROM rated GROUP BY 1)
SELECT r.user_id, count(*) AS n_rated, avg(r.r_stars - m.b_mean) AS bias
FROM rated r JOIN means m USING (business_id)
WHERE r.user_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 3
""")


def same_day_reviewers(reviews: DataFrame, min_reviews: int = 3) -> DataFrame:
    """(user, day) with at least ``min_reviews`` curated reviews."""
    return (reviews.where(F.col("user_id").isNotNull() & F.col("r_date").isNotNull())
            .groupBy("user_id", "r_date").agg(
                F.count(F.lit(1)).alias("n_reviews"), F.countDistinct("business_id").alias("n_businesses"),
                F.avg("r_stars").alias("avg_stars"))
            .where(F.col("n_reviews") >= min_reviews))


SAME_DAY_REVIEWERS_SQL = curated_sql("""
SELECT user_id, r_date, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       avg(r_stars) AS avg_stars
FROM reviews WHERE user_id IS NOT NULL AND r_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 3
""")


def repeat_reviewers(reviews: DataFrame) -> DataFrame:
    """Users who reviewed one restaurant more than once, with dates and the change in stars.

    star_change compares the latest-dated and earliest-dated reviews (ties by
    review_id); undated reviews take no part, and it is null when no review
    is dated or either star rating is null.
    """
    dated = F.when(F.col("r_date").isNotNull(), F.struct("r_date", "review_id", "r_stars"))
    pairs = (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id", "business_id").agg(
        F.countDistinct("review_id").alias("n_reviews"), F.min("r_date").alias("first_date"),
        F.max("r_date").alias("last_date"), F.min(dated).alias("first"), F.max(dated).alias("last")))
    return (pairs.where(F.col("n_reviews") >= 2)
            .select("user_id", "business_id", "n_reviews", "first_date", "last_date",
                    (F.col("last.r_stars") - F.col("first.r_stars")).alias("star_change")))


REPEAT_REVIEWERS_SQL = curated_sql("""
, ordered AS (
  SELECT user_id, business_id, r_stars,
         row_number() OVER (PARTITION BY user_id, business_id ORDER BY r_date, review_id) AS up,
         row_number() OVER (PARTITION BY user_id, business_id ORDER BY r_date DESC, review_id DESC) AS down
  FROM reviews WHERE user_id IS NOT NULL AND r_date IS NOT NULL
), ends AS (
  SELECT user_id, business_id, max(r_stars) FILTER (WHERE down = 1) - max(r_stars) FILTER (WHERE up = 1) AS change
  FROM ordered GROUP BY 1, 2
)
SELECT r.user_id, r.business_id, count(DISTINCT r.review_id) AS n_reviews, min(r.r_date) AS first_date,
       max(r.r_date) AS last_date, any_value(e.change) AS star_change
FROM reviews r LEFT JOIN ends e ON r.user_id = e.user_id AND r.business_id = e.business_id
WHERE r.user_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT r.review_id) >= 2
""")


def approx_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Per restaurant: its reviews and its distinct reviewers, both counted exactly.

    A sketch would be far off where a restaurant has only a few reviewers.
    Spark first reduces to (restaurant, user) pairs, spread over all tasks, so
    memory does not grow with a restaurant's reviews.
    """
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("user_id").alias("n_users_est"))


# -- runners -----------------------------------------------------------------
def user_activity_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return user_activity(c.users, c.reviews)


def user_cohorts_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return user_cohorts(c.users, c.reviews)


def user_rating_bias_at(spark: SparkSession, root: str) -> DataFrame:
    return user_rating_bias(Curated(spark, root).reviews)


def same_day_reviewers_at(spark: SparkSession, root: str) -> DataFrame:
    return same_day_reviewers(Curated(spark, root).reviews)


def repeat_reviewers_at(spark: SparkSession, root: str) -> DataFrame:
    return repeat_reviewers(Curated(spark, root).reviews)


def approx_distinct_reviewers_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_reviewers(Curated(spark, root).reviews)


def review_bursts(reviews: DataFrame, weeks: int = 8, factor: float = 3.0, min_reviews: int = 5) -> DataFrame:
    """Weeks in which a restaurant got at least ``factor`` times its trailing weekly average.

    Weeks start on Monday. The trailing average covers the ``weeks`` calendar
    weeks before, counting weeks without reviews as zero, so a first burst
    after a quiet spell stands out. Only weeks with at least ``min_reviews``
    reviews are reported. The window runs over one row per (business, week).
    """
    weekly = (reviews.where(F.col("r_date").isNotNull())
              .groupBy("business_id", F.date_trunc("week", "r_date").cast("date").alias("week"))
              .agg(F.count(F.lit(1)).alias("n_reviews")))
    idx = F.floor(F.unix_date("week") / 7)
    w = Window.partitionBy("business_id").orderBy(idx).rangeBetween(-weeks, -1)
    trailing = F.coalesce(F.sum("n_reviews").over(w), F.lit(0)) / F.lit(float(weeks))
    scored = weekly.withColumn("trailing_avg", trailing)
    return (scored.where((F.col("n_reviews") >= min_reviews)
                         & (F.col("n_reviews") >= F.lit(factor) * F.col("trailing_avg")))
            .select("business_id", "week", "n_reviews", "trailing_avg",
                    F.when(F.col("trailing_avg") > 0, F.col("n_reviews") / F.col("trailing_avg")).alias("ratio")))


REVIEW_BURSTS_SQL = curated_sql("""
, weekly AS (
  SELECT business_id, CAST(date_trunc('week', r_date) AS DATE) AS week, count(*) AS n_reviews
  FROM reviews WHERE r_date IS NOT NULL GROUP BY 1, 2
), scored AS (
  SELECT *, coalesce(sum(n_reviews) OVER (PARTITION BY business_id
              ORDER BY CAST(floor((week - DATE '1970-01-01') / 7) AS BIGINT)
              RANGE BETWEEN 8 PRECEDING AND 1 PRECEDING), 0) / 8.0 AS trailing_avg
  FROM weekly
)
SELECT business_id, week, n_reviews, trailing_avg,
       CASE WHEN trailing_avg > 0 THEN n_reviews / trailing_avg END AS ratio
FROM scored WHERE n_reviews >= 5 AND n_reviews >= 3.0 * trailing_avg
""")


def reviewer_overlap(reviews: DataFrame, threshold: float = 0.8, min_restaurants: int = 3) -> DataFrame:
    """Pairs of reviewers whose sets of reviewed restaurants have Jaccard similarity >= ``threshold``.

    Review rings often post to the same handful of restaurants; this finds
    them with the exact similarity join, never comparing all
    pairs of reviewers.
    """
    from revlens.operators.similarity import similar_pairs

    sets = (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.collect_set("business_id").alias("restaurants")))
    pairs = similar_pairs(sets.withColumn("n", F.size("restaurants")), "user_id", "restaurants", threshold,
                          min_restaurants, carry=("n",))
    return pairs.select(F.col("id_a").alias("user_id_a"), F.col("id_b").alias("user_id_b"),
                        F.col("n_a").alias("n_restaurants_a"), F.col("n_b").alias("n_restaurants_b"), "jaccard")


REVIEWER_OVERLAP_SQL = curated_sql("""
, sets AS (
  SELECT user_id, list_distinct(list(business_id)) AS w FROM reviews WHERE user_id IS NOT NULL GROUP BY 1
), sized AS (SELECT *, len(w) AS n FROM sets WHERE len(w) >= 3)
SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, a.n AS n_restaurants_a, b.n AS n_restaurants_b,
       len(list_intersect(a.w, b.w)) / (a.n + b.n - len(list_intersect(a.w, b.w))) AS jaccard
FROM sized a JOIN sized b ON a.user_id < b.user_id
WHERE len(list_intersect(a.w, b.w)) * 5 >= 4 * (a.n + b.n - len(list_intersect(a.w, b.w)))
""")


def review_bursts_at(spark: SparkSession, root: str) -> DataFrame:
    return review_bursts(Curated(spark, root).reviews)


def reviewer_overlap_at(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_overlap(Curated(spark, root).reviews)

"""Rating patterns of curated restaurants: yearly, monthly, rolling, by state, price, income and city.

Review aggregates are computed per business first (partial aggregation runs
map-side, so the hot restaurant costs one row per task, not one task), and
only those per-business rows are joined to listings or lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.plans.inputs import Curated, curated_sql


def star_histogram(stars: Column | str = "r_stars") -> list[Column]:
    """n_1 ... n_5: reviews with each whole star rating."""
    c = F.col(stars) if isinstance(stars, str) else stars
    return [F.count_if(c == k).alias(f"n_{k}") for k in range(1, 6)]


def yearly_pattern(reviews: DataFrame) -> DataFrame:
    """Per business and calendar year of r_date: volume, mean stars and star histogram."""
    return (reviews.where(F.col("r_date").isNotNull())
            .groupBy("business_id", F.year("r_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("r_stars").alias("avg_stars"),
                 *star_histogram()))


def rating_pattern_successful(business: DataFrame, reviews: DataFrame, min_stars: float = 4.0) -> DataFrame:
    """Yearly rating pattern of restaurants listed with at least ``min_stars``."""
    good = business.where(F.col("b_stars") >= min_stars).select(F.col("b_id").alias("business_id"))
    return yearly_pattern(reviews.join(good, "business_id", "left_semi"))


RATING_PATTERN_SUCCESSFUL_SQL = curated_sql("""
SELECT business_id, CAST(year(r_date) AS INTEGER) AS year, count(*) AS n_reviews,
       avg(r_stars) AS avg_stars,
       count(*) FILTER (WHERE r_stars = 1) AS n_1, count(*) FILTER (WHERE r_stars = 2) AS n_2,
       count(*) FILTER (WHERE r_stars = 3) AS n_3, count(*) FILTER (WHERE r_stars = 4) AS n_4,
       count(*) FILTER (WHERE r_stars = 5) AS n_5
FROM reviews
WHERE r_date IS NOT NULL AND business_id IN (SELECT b_id FROM business WHERE b_stars >= 4.0)
GROUP BY 1, 2
""")


def per_business_stars(reviews: DataFrame) -> DataFrame:
    """(business_id, n_reviews, n_rated, sum_stars) per business."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("r_stars").alias("n_rated"),
        F.sum("r_stars").alias("sum_stars"))


def ratings_by_income_band(reviews: DataFrame, income: DataFrame) -> DataFrame:
    """Reviews by income band (avg_income rounded down to 10,000) of their ZIP code."""
    bands = income.select("zip_code", (F.floor(F.col("avg_income") / 10000) * 10000).cast("int").alias("band"))
    joined = reviews.join(bands, "zip_code", "left")
    return joined.groupBy("band").agg(
        F.countDistinct("business_id").alias("n_businesses"), F.count(F.lit(1)).alias("n_reviews"),
        F.avg("r_stars").alias("avg_stars"))


RATINGS_BY_INCOME_BAND_SQL = curated_sql("""
SELECT CAST(floor(i.avg_income / 10000) * 10000 AS INTEGER) AS band,
       count(DISTINCT r.business_id) AS n_businesses, count(*) AS n_reviews, avg(r.r_stars) AS avg_stars
FROM reviews r LEFT JOIN income i ON r.zip_code = i.zip_code
GROUP BY 1
""")


def ratings_by_price_range(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed and reviewed ratings per (state, pricerange); groups without reviews count 0."""
    per_biz = per_business_stars(reviews).withColumnRenamed("business_id", "b_id")
    joined = business.select("b_id", "state", "pricerange", "b_stars").join(per_biz, "b_id", "left")
    return joined.groupBy("state", "pricerange").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.avg("b_stars").alias("avg_b_stars"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
        (F.sum("sum_stars") / F.sum("n_rated")).alias("avg_review_stars"))


RATINGS_BY_PRICE_RANGE_SQL = curated_sql("""
, listed AS (
  SELECT state, pricerange, count(*) AS n_businesses, avg(b_stars) AS avg_b_stars
  FROM business GROUP BY 1, 2
), reviewed AS (
  SELECT b.state, b.pricerange, count(*) AS n_reviews, avg(r.r_stars) AS avg_review_stars
  FROM business b JOIN reviews r ON r.business_id = b.b_id GROUP BY 1, 2
)
SELECT l.state, l.pricerange, l.n_businesses, l.avg_b_stars,
       coalesce(v.n_reviews, 0) AS n_reviews, v.avg_review_stars
FROM listed l LEFT JOIN reviewed v ON l.state = v.state AND l.pricerange = v.pricerange
""")


def ratings_by_state_year(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per served state and year: review volume, mean stars, active reviewers and restaurants."""
    states = business.select(F.col("b_id").alias("business_id"), "state")
    dated = reviews.where(F.col("r_date").isNotNull()).join(states, "business_id")
    return dated.groupBy("state", F.year("r_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("r_stars").alias("avg_stars"),
        F.countDistinct("user_id").alias("n_users"), F.countDistinct("business_id").alias("n_businesses"))


RATINGS_BY_STATE_YEAR_SQL = curated_sql("""
SELECT b.state, CAST(year(r.r_date) AS INTEGER) AS year, count(*) AS n_reviews, avg(r.r_stars) AS avg_stars,
       count(DISTINCT r.user_id) AS n_users, count(DISTINCT r.business_id) AS n_businesses
FROM reviews r JOIN business b ON r.business_id = b.b_id
WHERE r.r_date IS NOT NULL
GROUP BY 1, 2
""")


def rated_means(reviews: DataFrame) -> DataFrame:
    """(business_id, n_rated, review_mean) over reviews with stars."""
    return (reviews.where(F.col("r_stars").isNotNull()).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("n_rated"), F.avg("r_stars").alias("review_mean")))


def business_star_gap(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed stars against the mean of curated review stars, per restaurant."""
    listed = business.select(F.col("b_id").alias("business_id"), F.col("b_stars").cast("double").alias("b_stars"))
    return (listed.join(rated_means(reviews), "business_id")
            .select("business_id", "b_stars", "n_rated", "review_mean",
                    (F.col("review_mean") - F.col("b_stars")).alias("gap")))


BUSINESS_STAR_GAP_SQL = curated_sql("""
SELECT b.b_id AS business_id, CAST(b.b_stars AS DOUBLE) AS b_stars, count(*) AS n_rated,
       avg(r.r_stars) AS review_mean, avg(r.r_stars) - CAST(b.b_stars AS DOUBLE) AS gap
FROM business b JOIN reviews r ON r.business_id = b.b_id
WHERE r.r_stars IS NOT NULL
GROUP BY b.b_id, b.b_stars
""")


def city_top_restaurants(business: DataFrame, reviews: DataFrame, k: int = 10, min_reviews: int = 20,
                         ) -> DataFrame:
    """Top ``k`` restaurants per (state, city) by mean review stars, among those with enough ratings."""
    scored = (business.select(F.col("b_id").alias("business_id"), "state", "city")
              .join(rated_means(reviews).where(F.col("n_rated") >= min_reviews), "business_id"))
    w = Window.partitionBy("state", "city").orderBy(
        F.desc("review_mean"), F.desc("n_rated"), F.asc("business_id"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("state", "city", F.col("rank").cast("int"), "business_id",
                    F.col("review_mean").alias("avg_stars"), "n_rated"))


CITY_TOP_RESTAURANTS_SQL = curated_sql("""
, rated AS (
  SELECT b.b_id AS business_id, b.state, b.city, avg(r.r_stars) AS avg_stars, count(*) AS n_rated
  FROM business b JOIN reviews r ON r.business_id = b.b_id
  WHERE r.r_stars IS NOT NULL
  GROUP BY 1, 2, 3
  HAVING count(*) >= 20
)
SELECT state, city, rank, business_id, avg_stars, n_rated FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state, city
                                    ORDER BY avg_stars DESC, n_rated DESC, business_id ASC) AS INTEGER) AS rank
  FROM rated) WHERE rank <= 10
""")


def category_list(categories: Column | str = "categories") -> Column:
    """Distinct, trimmed, non-empty categories of a listing (brackets and quotes removed)."""
    c = F.col(categories) if isinstance(categories, str) else categories
    parts = F.transform(F.split(F.regexp_replace(c, r'[\[\]"]', ""), ","), lambda p: F.trim(p))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def category_breakdown(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Restaurant count, listed stars and review volume per category."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    per_biz = (business.select(F.col("b_id").alias("business_id"), "b_stars",
                               F.explode(category_list("categories")).alias("category"))
               .join(counts, "business_id", "left"))
    return per_biz.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.avg("b_stars").alias("avg_b_stars"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"))


CATEGORY_BREAKDOWN_SQL = curated_sql("""
, cats AS (
  SELECT DISTINCT b_id, b_stars, trim(c) AS category
  FROM business, unnest(string_split(regexp_replace(categories, '[\\[\\]"]', '', 'g'), ',')) AS t(c)
  WHERE trim(c) <> ''
), counts AS (SELECT business_id, count(*) AS n FROM reviews GROUP BY 1)
SELECT category, count(*) AS n_businesses, avg(b_stars) AS avg_b_stars,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_reviews
FROM cats LEFT JOIN counts ON cats.b_id = counts.business_id
GROUP BY 1
""")


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Per business and month: review count and mean stars."""
    return (reviews.where(F.col("r_date").isNotNull())
            .groupBy("business_id", F.trunc("r_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("r_stars").alias("avg_stars")))


MONTHLY_REVIEW_VOLUME_SQL = curated_sql("""
SELECT business_id, CAST(date_trunc('month', r_date) AS DATE) AS month, count(*) AS n_reviews,
       avg(r_stars) AS avg_stars
FROM reviews WHERE r_date IS NOT NULL GROUP BY 1, 2
""")


def rolling_business_rating(reviews: DataFrame, days: int = 90) -> DataFrame:
    """Each rated review with its restaurant's trailing ``days``-day mean rating.

    The window runs over one row per (business, day), not per review, so a
    restaurant with millions of reviews needs at most one row per calendar day
    in its window; the daily figures are then joined back on (business, day).
    """
    rated = reviews.where(F.col("r_date").isNotNull() & F.col("r_stars").isNotNull())
    daily = rated.groupBy("business_id", "r_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("r_stars").alias("s"))
    w = (Window.partitionBy("business_id").orderBy(F.unix_date("r_date"))
         .rangeBetween(-(days - 1), 0))
    rolling = daily.select("business_id", "r_date",
                           F.sum("n").over(w).alias("rolling_n"),
                           (F.sum("s").over(w) / F.sum("n").over(w)).alias("rolling_avg"))
    return (rated.select("review_id", "business_id", "r_date")
            .join(rolling, ["business_id", "r_date"])
            .select("review_id", "business_id", "r_date", F.col("rolling_n").cast("bigint"), "rolling_avg"))


ROLLING_BUSINESS_RATING_SQL = curated_sql("""
, rated AS (SELECT * FROM reviews WHERE r_date IS NOT NULL AND r_stars IS NOT NULL)
SELECT a.review_id, a.business_id, a.r_date, count(*) AS rolling_n, avg(b.r_stars) AS rolling_avg
FROM rated a JOIN rated b
  ON a.business_id = b.business_id AND b.r_date BETWEEN a.r_date - INTERVAL 89 DAY AND a.r_date
GROUP BY 1, 2, 3
""")


def first_reviews(reviews: DataFrame) -> DataFrame:
    """The earliest dated review of each restaurant (ties: smallest review_id)."""
    first = (reviews.where(F.col("r_date").isNotNull()).groupBy("business_id")
             .agg(F.min(F.struct("r_date", "review_id", "user_id", "r_stars")).alias("f")))
    return first.select("business_id", "f.review_id", "f.r_date", "f.user_id", "f.r_stars")


FIRST_REVIEWS_SQL = curated_sql("""
SELECT business_id, review_id, r_date, user_id, r_stars FROM reviews WHERE r_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY r_date, review_id) = 1
""")


def income_rating_correlation(business: DataFrame, reviews: DataFrame, income: DataFrame) -> DataFrame:
    """Pearson correlation of ZIP income with restaurant mean review stars, per state and overall."""
    incomes = income.where(F.col("avg_income").isNotNull()).select(
        F.col("zip_code").alias("postal_code"), F.col("avg_income").cast("double").alias("x"))
    points = (business.select(F.col("b_id").alias("business_id"), "state", "postal_code").join(incomes, "postal_code")
              .join(rated_means(reviews), "business_id")
              .select("state", "x", F.col("review_mean").alias("y")))
    n = F.count(F.lit(1))
    pearson = F.when((n >= 3) & (F.var_pop("x") > 0) & (F.var_pop("y") > 0), F.corr("x", "y"))
    by_state = points.rollup("state").agg(n.alias("n_points"), pearson.alias("pearson"),
                                          F.grouping("state").alias("g"))
    return by_state.select(F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("state")).alias("state"),
                           "n_points", "pearson")


INCOME_RATING_CORRELATION_SQL = curated_sql("""
, points AS (
  SELECT b.state, CAST(i.avg_income AS DOUBLE) AS x, avg(r.r_stars) AS y
  FROM business b JOIN income i ON b.postal_code = i.zip_code
  JOIN reviews r ON r.business_id = b.b_id
  WHERE i.avg_income IS NOT NULL AND r.r_stars IS NOT NULL
  GROUP BY b.b_id, b.state, i.avg_income
), grouped AS (
  SELECT state, x, y FROM points UNION ALL SELECT 'ALL', x, y FROM points
)
SELECT state, count(*) AS n_points,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson
FROM grouped GROUP BY 1
""")


def approx_review_length_quantiles(business: DataFrame, reviews: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of review length (characters) per state.

    ``percentile_approx`` keeps a bounded-size quantile summary per group and
    merges partial summaries, so the hot restaurant's state is summarised
    without sorting its lengths; with ``accuracy`` 10,000 the rank error is at
    most n / 10,000.
    """
    states = business.select(F.col("b_id").alias("business_id"), "state")
    lengths = (reviews.where(F.col("review").isNotNull()).join(states, "business_id")
               .select("state", F.char_length("review").alias("len")))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("state", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


# -- runners over a folder of landing tables ----------------------------------
def rating_pattern_successful_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return rating_pattern_successful(c.business, c.reviews)


def ratings_by_income_band_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return ratings_by_income_band(c.reviews, c.income)


def ratings_by_price_range_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return ratings_by_price_range(c.business, c.reviews)


def ratings_by_state_year_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return ratings_by_state_year(c.business, c.reviews)


def business_star_gap_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return business_star_gap(c.business, c.reviews)


def city_top_restaurants_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return city_top_restaurants(c.business, c.reviews)


def category_breakdown_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return category_breakdown(c.business, c.reviews)


def monthly_review_volume_at(spark: SparkSession, root: str) -> DataFrame:
    return monthly_review_volume(Curated(spark, root).reviews)


def rolling_business_rating_at(spark: SparkSession, root: str) -> DataFrame:
    return rolling_business_rating(Curated(spark, root).reviews)


def first_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    return first_reviews(Curated(spark, root).reviews)


def income_rating_correlation_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return income_rating_correlation(c.business, c.reviews, c.income)


def approx_review_length_quantiles_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return approx_review_length_quantiles(c.business, c.reviews)

"""Data-quality reports: rejects, drop reasons, broken references, redeliveries and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.config import RESTAURANT_MARK, SERVED_STATES
from revlens.functions.columns import event_time, iso_date_prefix, whole_stars
from revlens.plans import curation
from revlens.operators.geo import nearest_site
from revlens.plans.inputs import Curated, curated_sql
from revlens.sources.tables import quarantined


def review_rejects(review_raw: DataFrame, biz_raw: DataFrame, member_raw: DataFrame) -> DataFrame:
    """Latest review deliveries that fail a check, with the first failed check as reason."""
    current = curation.latest_reviews(review_raw)
    businesses = biz_raw.select(F.col("business_id").alias("_b")).distinct()
    members = member_raw.select(F.col("user_id").alias("_u")).distinct()
    checked = (current.join(businesses, F.col("business_id") == F.col("_b"), "left")
               .join(members, F.col("user_id") == F.col("_u"), "left"))
    reason = (F.when(F.col("text").isNull() | F.col("text").rlike(r"^[ \t\n\r\f\x0B]*$"), "missing_text")
              .when(iso_date_prefix("date").isNull(), "bad_date")
              .when(whole_stars("stars").isNull(), "bad_stars")
              .when(F.col("_b").isNull(), "unknown_business")
              .when(F.col("user_id").isNull(), "missing_user")
              .when(F.col("_u").isNull(), "unknown_user"))
    return checked.select("review_id", reason.alias("reason")).where(F.col("reason").isNotNull())


REVIEW_REJECTS_SQL = curated_sql("""
SELECT review_id, CASE
    WHEN text IS NULL OR regexp_full_match(text, '[ \\t\\n\\r\\f\\x0B]*') THEN 'missing_text'
    WHEN NOT coalesce(regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
         OR TRY_CAST(substr(date, 1, 10) AS DATE) IS NULL THEN 'bad_date'
    WHEN stars IS NULL OR NOT (stars BETWEEN 1 AND 5 AND stars = floor(stars)) THEN 'bad_stars'
    WHEN business_id NOT IN (SELECT business_id FROM biz_raw) THEN 'unknown_business'
    WHEN user_id IS NULL THEN 'missing_user'
    WHEN user_id NOT IN (SELECT user_id FROM member_raw) THEN 'unknown_user'
  END AS reason
FROM review_latest WHERE reason IS NOT NULL
""")


def business_drop_reasons(biz_raw: DataFrame) -> DataFrame:
    """How many listings the curation keeps, and why the others are left out."""
    current = curation.latest_listings(biz_raw)
    reason = (F.when(F.coalesce(F.col("is_open") != 1, F.lit(True)), "closed")
              .when(~F.coalesce(F.col("state").isin(list(SERVED_STATES)), F.lit(False)), "state")
              .when(~F.coalesce(F.col("categories").contains(RESTAURANT_MARK), F.lit(False)), "category")
              .otherwise("kept"))
    return current.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_businesses"))


BUSINESS_DROP_REASONS_SQL = curated_sql("""
SELECT CASE WHEN is_open IS NULL OR is_open <> 1 THEN 'closed'
            WHEN state IS NULL OR state NOT IN ('PA', 'NV', 'NC', 'IL', 'OH', 'AZ', 'WI') THEN 'state'
            WHEN categories IS NULL OR strpos(categories, 'Restaurant') = 0 THEN 'category'
            ELSE 'kept' END AS reason, count(*) AS n_businesses
FROM biz_latest GROUP BY 1
""")


def referential_integrity(review_raw: DataFrame, biz_raw: DataFrame, member_raw: DataFrame,
                          zip_county_raw: DataFrame, income: DataFrame) -> DataFrame:
    """Counts of rows whose references point nowhere, one row per check."""
    reviews = curation.latest_reviews(review_raw).select("business_id", "user_id")
    listings = curation.latest_listings(biz_raw).select("postal_code")
    biz_ids = biz_raw.select(F.col("business_id").alias("_b")).distinct()
    user_ids = member_raw.select(F.col("user_id").alias("_u")).distinct()
    zip_ids = zip_county_raw.select(F.col("zip_code").alias("_z")).distinct()
    review_checks = (reviews.join(biz_ids, F.col("business_id") == F.col("_b"), "left")
                     .join(user_ids, F.col("user_id") == F.col("_u"), "left")
                     .agg(F.count(F.lit(1)).alias("n"),
                          F.count_if(F.col("_b").isNull()).alias("bad_business"),
                          F.count("user_id").alias("n_user"),
                          F.count_if(F.col("user_id").isNotNull() & F.col("_u").isNull()).alias("bad_user"),
                          F.count_if(F.col("user_id").isNull()).alias("null_user")))
    zips = listings.where(F.col("postal_code").isNotNull() & (F.col("postal_code") != ""))
    zip_check = (zips.join(zip_ids, F.col("postal_code") == F.col("_z"), "left")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_z").isNull()).alias("bad")))
    served = [s.lower() for s in SERVED_STATES]
    served_zips = zip_county_raw.where(F.lower("state").isin(served)).select("zip_code").distinct()
    matched = income.select(F.col("zip_code").alias("_m"))
    income_check = (served_zips.join(matched, F.col("zip_code") == F.col("_m"), "left")
                    .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_m").isNull()).alias("bad")))

    def check(name: str, checked: str, failed: str) -> Column:
        return F.struct(F.lit(name).alias("check"), F.col(checked).alias("n_checked"), F.col(failed).alias("n_failed"))

    # Exploding the one row of review counts keeps the reviews to a single scan.
    of_reviews = review_checks.select(F.inline(F.array(
        check("review_business", "n", "bad_business"), check("review_user", "n_user", "bad_user"),
        check("review_null_user", "n", "null_user"))))
    return (of_reviews.unionByName(zip_check.select(check("business_zip", "n", "bad").alias("c")).select("c.*"))
            .unionByName(income_check.select(check("zip_income", "n", "bad").alias("c")).select("c.*")))


REFERENTIAL_INTEGRITY_SQL = curated_sql("""
SELECT 'review_business' AS "check", count(*) AS n_checked,
       count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM biz_raw)) AS n_failed
FROM review_latest
UNION ALL
SELECT 'review_user', count(user_id),
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM member_raw
                                                                      WHERE user_id IS NOT NULL))
FROM review_latest
UNION ALL
SELECT 'review_null_user', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM review_latest
UNION ALL
SELECT 'business_zip', count(*),
       count(*) FILTER (WHERE postal_code NOT IN (SELECT zip_code FROM zip_county_raw))
FROM biz_latest WHERE postal_code IS NOT NULL AND postal_code <> ''
UNION ALL
SELECT 'zip_income', count(*), count(*) FILTER (WHERE zip_code NOT IN (SELECT zip_code FROM income))
FROM (SELECT DISTINCT zip_code FROM zip_county_raw
      WHERE lower(state) IN ('pa', 'nv', 'nc', 'il', 'oh', 'az', 'wi'))
""")


def duplicate_deliveries(review_raw: DataFrame) -> DataFrame:
    """Reviews delivered more than once: deliveries, distinct versions, first and last delivery."""
    cols = review_raw.columns
    versions = review_raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("review_id").agg(
                F.sum("copies").alias("n_deliveries"), F.count(F.lit(1)).alias("n_versions"),
                F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("n_deliveries") >= 2)
            .select("review_id", F.col("n_deliveries").cast("bigint"), "n_versions",
                    "first_ingested_at", "last_ingested_at"))


DUPLICATE_DELIVERIES_SQL = curated_sql("""
, versions AS (
  SELECT review_id, business_id, user_id, stars, date, text, ingested_at, count(*) AS copies
  FROM review_raw GROUP BY ALL
)
SELECT review_id, CAST(sum(copies) AS BIGINT) AS n_deliveries, count(*) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM versions GROUP BY 1 HAVING sum(copies) >= 2
""")


def review_change_log(review_raw: DataFrame) -> DataFrame:
    """One row per delivered version after the first: when it changed, stars and whether text changed."""
    versions = review_raw.dropDuplicates()
    w = Window.partitionBy("review_id").orderBy("ingested_at", "stars", "text", "date", "business_id", "user_id")
    prev = versions.select("review_id", "ingested_at", "stars", "text",
                           F.lag("stars").over(w).alias("stars_before"),
                           F.lag("text").over(w).alias("text_before"),
                           F.row_number().over(w).alias("version"))
    return prev.where(F.col("version") > 1).select(
        "review_id", F.col("ingested_at").alias("changed_at"), "stars_before",
        F.col("stars").alias("stars_after"), (~F.col("text").eqNullSafe(F.col("text_before"))).alias("text_changed"))


REVIEW_CHANGE_LOG_SQL = curated_sql("""
, versions AS (SELECT DISTINCT * FROM review_raw),
  ordered AS (
  SELECT review_id, ingested_at, stars, text,
         lag(stars) OVER w AS stars_before, lag(text) OVER w AS text_before, row_number() OVER w AS version
  FROM versions WINDOW w AS (PARTITION BY review_id ORDER BY ingested_at)
)
SELECT review_id, ingested_at AS changed_at, stars_before, stars AS stars_after,
       text IS DISTINCT FROM text_before AS text_changed
FROM ordered WHERE version > 1
""")


def late_arrivals(review_raw: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Reviews whose first delivery came at least ``min_lag_days`` after they were written."""
    timed = review_raw.select("review_id", "business_id", "ingested_at", event_time("date").alias("event_time"))
    first = (timed.where(F.col("event_time").isNotNull()).groupBy("review_id")
             .agg(F.min(F.struct("ingested_at", "event_time", "business_id")).alias("f")))
    lag = F.floor((F.unix_micros(F.col("f.ingested_at")) - F.unix_micros(F.col("f.event_time")))
                  / F.lit(86_400_000_000)).cast("int")
    return (first.select("review_id", F.col("f.business_id").alias("business_id"),
                         F.col("f.event_time").alias("event_time"),
                         F.col("f.ingested_at").alias("first_ingested_at"), lag.alias("lag_days"))
            .where(F.col("lag_days") >= min_lag_days))


LATE_ARRIVALS_SQL = curated_sql("""
, timed AS (
  SELECT review_id, business_id, ingested_at,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(date AS TIMESTAMP) END AS event_time
  FROM review_raw
), firsts AS (
  SELECT * FROM timed WHERE event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) = 1
)
SELECT review_id, business_id, event_time, ingested_at AS first_ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(event_time)) / 86400000000.0) AS INTEGER) AS lag_days
FROM firsts
WHERE floor((epoch_us(ingested_at) - epoch_us(event_time)) / 86400000000.0) >= 30
""")


def profile_count_drift(users: DataFrame, latest: DataFrame) -> DataFrame:
    """Profile review count against reviews actually delivered, per curated user."""
    delivered = (latest.where(F.col("user_id").isNotNull()).groupBy("user_id")
                 .agg(F.countDistinct("review_id").alias("delivered")))
    return (users.select("user_id", F.col("review_count").alias("profile_count")).join(delivered, "user_id")
            .select("user_id", "profile_count", "delivered",
                    (F.col("delivered") - F.col("profile_count")).alias("excess")))


PROFILE_COUNT_DRIFT_SQL = curated_sql("""
SELECT u.user_id, u.review_count AS profile_count, count(DISTINCT r.review_id) AS delivered,
       count(DISTINCT r.review_id) - u.review_count AS excess
FROM users u JOIN review_latest r ON r.user_id = u.user_id
GROUP BY u.user_id, u.review_count
""")


def unmatched_restaurant_zips(business: DataFrame, zip_county_raw: DataFrame, income: DataFrame) -> DataFrame:
    """Curated restaurants whose ZIP has no income row, with the cause."""
    zips = zip_county_raw.select(F.col("zip_code").alias("_z")).distinct()
    matched = income.select(F.col("zip_code").alias("_m"))
    joined = (business.select("b_id", "postal_code").join(matched, F.col("postal_code") == F.col("_m"), "left")
              .where(F.col("_m").isNull()))
    joined = joined.join(zips, F.col("postal_code") == F.col("_z"), "left")
    reason = (F.when(F.col("postal_code").isNull() | (F.col("postal_code") == ""), "no_postal_code")
              .when(F.col("_z").isNull(), "unknown_zip").otherwise("no_income"))
    return joined.select("b_id", "postal_code", reason.alias("reason"))


UNMATCHED_RESTAURANT_ZIPS_SQL = curated_sql("""
SELECT b_id, postal_code,
       CASE WHEN postal_code IS NULL OR postal_code = '' THEN 'no_postal_code'
            WHEN postal_code NOT IN (SELECT zip_code FROM zip_county_raw) THEN 'unknown_zip'
            ELSE 'no_income' END AS reason
FROM business
WHERE postal_code IS NULL OR postal_code NOT IN (SELECT zip_code FROM income)
""")


def repair_restaurant_zips(business: DataFrame, zip_county_raw: DataFrame, income: DataFrame,
                           reviews: DataFrame) -> DataFrame:
    """A ZIP code for restaurants that lack a usable one, and the reviews that it would bring back.

    A ZIP+4 code gives its first five digits, if those are a known ZIP code.
    Other restaurants take the nearest ZIP code of their state. ``reviews`` are
    the latest reviews, curated or not.
    """
    lost = (unmatched_restaurant_zips(business, zip_county_raw, income).where("reason <> 'no_income'").select("b_id")
            .join(business.select("b_id", "postal_code", F.lower("state").alias("region"), F.col("latitude").alias("lat"),
                                  F.col("longitude").alias("lon")), "b_id"))
    zips = zip_county_raw.select(F.col("zip_code").alias("zip4")).distinct()
    short = F.when(F.col("postal_code").rlike("^[0-9]{5}-[0-9]{4}$"), F.substring("postal_code", 1, 5))
    lost = lost.withColumn("_short", short).join(zips, F.col("_short") == F.col("zip4"), "left").checkpoint()
    by_code = lost.where("zip4 is not null").select("b_id", "postal_code", F.col("zip4").alias("zip_code"),
                                                    F.lit("zip4").alias("method"), F.lit(None).cast("double").alias("distance_km"))
    place = {c: F.when(F.trim(n).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), F.trim(n).try_cast("double")).alias(c)
             for c, n in (("lat", "latitude"), ("lon", "longitude"))}
    sites = (zip_county_raw.select(F.col("zip_code").alias("site"), F.lower("state").alias("region"), *place.values())
             .where("lat is not null and lon is not null"))
    points = lost.where("zip4 is null and lat is not null and lon is not null and not (lat = 0 and lon = 0)")
    found = nearest_site(points.select(F.col("b_id").alias("id"), "lat", "lon", "region"), sites)
    by_place = found.join(lost, found["id"] == lost["b_id"]).select(
        "b_id", "postal_code", F.col("site").alias("zip_code"), F.lit("nearest").alias("method"), "distance_km")
    known = income.select("zip_code", F.lit(True).alias("_known"))
    repaired = by_code.unionByName(by_place).join(known, "zip_code", "left").withColumn("has_income", F.col("_known").isNotNull())
    counts = (reviews.select(F.col("business_id").alias("b_id")).join(repaired.where("has_income").select("b_id"), "b_id", "left_semi")
              .groupBy("b_id").agg(F.count(F.lit(1)).alias("n")))
    return repaired.join(counts, "b_id", "left").select(
        "b_id", "postal_code", "zip_code", "method", "distance_km", "has_income",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_reviews"))


REPAIR_RESTAURANT_ZIPS_SQL = curated_sql(r"""
, lost AS (
  SELECT *, CASE WHEN regexp_full_match(postal_code, '[0-9]{5}-[0-9]{4}') THEN substr(postal_code, 1, 5) END AS short
  FROM business
  WHERE postal_code IS NULL OR postal_code NOT IN (SELECT zip_code FROM zip_county_raw)
), by_code AS (
  SELECT b_id, postal_code, short AS zip_code, 'zip4' AS method, CAST(NULL AS DOUBLE) AS distance_km
  FROM lost WHERE short IN (SELECT zip_code FROM zip_county_raw)
), sites AS (
  SELECT zip_code, lower(state) AS state, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
  FROM zip_county_raw WHERE TRY_CAST(latitude AS DOUBLE) IS NOT NULL AND TRY_CAST(longitude AS DOUBLE) IS NOT NULL
), by_place AS (
  SELECT b_id, postal_code, zip_code, 'nearest' AS method,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(lat - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)))) AS distance_km
  FROM lost JOIN sites ON lower(lost.state) = sites.state
  WHERE b_id NOT IN (SELECT b_id FROM by_code) AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT (latitude = 0 AND longitude = 0)
  QUALIFY row_number() OVER (PARTITION BY b_id ORDER BY distance_km, zip_code) = 1
), repaired AS (SELECT * FROM by_code UNION ALL SELECT * FROM by_place)
SELECT r.*, zip_code IN (SELECT zip_code FROM income) AS has_income,
       CASE WHEN zip_code IN (SELECT zip_code FROM income)
            THEN (SELECT count(*) FROM review_latest v WHERE v.business_id = r.b_id) ELSE 0 END AS n_reviews
FROM repaired r
""")


def county_income_collisions(income_full: DataFrame, income_first_word: DataFrame) -> DataFrame:
    """ZIPs whose income differs between full-name and first-word county matching."""
    full = income_full.select("zip_code", F.col("avg_income").alias("income_full"), F.lit(True).alias("in_full"))
    first = income_first_word.select("zip_code", F.col("avg_income").alias("income_first_word"),
                                     F.lit(True).alias("in_first"))
    both = full.join(first, "zip_code", "full")
    status = (F.when(F.col("in_first").isNull(), "only_full")
              .when(F.col("in_full").isNull(), "only_first_word")
              .when(~F.col("income_full").eqNullSafe(F.col("income_first_word")), "different_income"))
    return (both.select("zip_code", "income_full", "income_first_word", status.alias("status"))
            .where(F.col("status").isNotNull()))


COUNTY_INCOME_COLLISIONS_SQL = curated_sql("""
SELECT coalesce(f.zip_code, w.zip_code) AS zip_code, f.avg_income AS income_full,
       w.avg_income AS income_first_word,
       CASE WHEN w.zip_code IS NULL THEN 'only_full' WHEN f.zip_code IS NULL THEN 'only_first_word'
            ELSE 'different_income' END AS status
FROM income f FULL JOIN income_first_word w ON f.zip_code = w.zip_code
WHERE f.zip_code IS NULL OR w.zip_code IS NULL OR f.avg_income IS DISTINCT FROM w.avg_income
""")


# -- runners -----------------------------------------------------------------
def review_rejects_at(spark: SparkSession, root: str) -> DataFrame:
    raw = Curated(spark, root).raw
    return quarantined(review_rejects(raw.review_raw, raw.biz_raw, raw.member_raw), "review-rejects")


def business_drop_reasons_at(spark: SparkSession, root: str) -> DataFrame:
    return business_drop_reasons(Curated(spark, root).raw.biz_raw)


def referential_integrity_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return referential_integrity(c.raw.review_raw, c.raw.biz_raw, c.raw.member_raw, c.raw.zip_county_raw,
                                 c.income)


def duplicate_deliveries_at(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_deliveries(Curated(spark, root).raw.review_raw)


def review_change_log_at(spark: SparkSession, root: str) -> DataFrame:
    return review_change_log(Curated(spark, root).raw.review_raw)


def late_arrivals_at(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(Curated(spark, root).raw.review_raw)


def profile_count_drift_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return profile_count_drift(c.users, c.latest_reviews)


def unmatched_restaurant_zips_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return unmatched_restaurant_zips(c.business, c.raw.zip_county_raw, c.income)


def repair_restaurant_zips_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return repair_restaurant_zips(c.business, c.raw.zip_county_raw, c.income, c.latest_reviews)


def county_income_collisions_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return county_income_collisions(c.income, c.income_first_word)

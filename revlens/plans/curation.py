"""Curation: raw deliveries into the keyed business, user, review and income tables.

Each ``curate_*`` function is a pure DataFrame transformation; ``run_curation``
and ``curate_reviews_incremental`` write the results as keyed tables. Filters are native
expressions, so Catalyst pushes them to the scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.config import INCOME_HEADER_LABELS, RESTAURANT_MARK, SERVED_STATES, STATE_NAME_CODES
from revlens.functions.columns import digits_int, iso_date_prefix, price_range, state_code, whole_stars
from revlens.operators.keyed import latest_by_key
from revlens.sources.tables import BatchTable, save_table

BUSINESS = T.StructType([
    T.StructField("b_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("categories", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("pricerange", T.IntegerType()),
    T.StructField("b_stars", T.FloatType()),
])

USER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("member_since", T.DateType()),
    T.StructField("average_stars", T.FloatType()),
])

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("r_stars", T.IntegerType()),
    T.StructField("r_date", T.DateType()),
])

INCOME = T.StructType([
    T.StructField("zip_code", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("avg_income", T.IntegerType()),
])

# The stored review table keeps each review's latest delivery time and whether
# that delivery passes the curation filters, so later deliveries can replace it.
REVIEW_STORED = T.StructType(REVIEW.fields + [
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_keep", T.BooleanType()),
])


# -- income -----------------------------------------------------------------
def income_by_county(county_income_raw: DataFrame, county_match: str = "full") -> DataFrame:
    """County income rows of the served states: (county_key, state, avg_income).

    ``county_match='full'`` keys a county by its whole lower-cased name minus a
    trailing ' county'; ``'first_word'`` keys it by its first word only, the legacy
    rule kept for comparison (multi-word counties miss, shared first words collide).
    """
    label = F.col("_c2")
    head = F.substring_index(label, ",", 1)
    tail = F.expr("substr(_c2, instr(_c2, ',') + 1)")
    if county_match == "full":
        county_key = F.regexp_replace(F.lower(head), " county$", "")
    elif county_match == "first_word":
        county_key = F.substring_index(F.lower(head), " ", 1)
    else:
        raise ValueError(f"county_match must be 'full' or 'first_word', not {county_match!r}")
    return (county_income_raw
            .where(label.isNotNull() & ~label.isin(*INCOME_HEADER_LABELS) & label.contains(","))
            .select(county_key.alias("county_key"),
                    state_code(F.trim(tail)).alias("state"),
                    digits_int("_c7").alias("avg_income"))
            .where(F.col("state").isNotNull()))


def zip_counties(zip_county_raw: DataFrame, states: Sequence[str] = SERVED_STATES) -> DataFrame:
    """ZIP rows of the served states: (zip_code, state, county, county_key), codes lower-cased."""
    codes = [s.lower() for s in states]
    return (zip_county_raw
            .select("zip_code", F.lower("state").alias("state"), F.lower("county").alias("county"))
            .where(F.col("state").isin(codes) & F.col("county").isNotNull())
            .withColumn("county_key", F.col("county")))


def curate_income(county_income_raw: DataFrame, zip_county_raw: DataFrame,
                  states: Sequence[str] = SERVED_STATES, county_match: str = "full") -> DataFrame:
    """Each served ZIP code with its county's median household income, one row per zip_code.

    A ZIP with several matching income rows keeps the greatest county, then the
    greatest income (nulls last); in ``first_word`` mode the greatest income
    decides first.
    """
    wanted = {s.lower() for s in states}
    unknown = wanted - set(STATE_NAME_CODES.values())
    if unknown:
        raise ValueError(f"no state name known for {sorted(unknown)}")
    income = income_by_county(county_income_raw, county_match).where(F.col("state").isin(sorted(wanted)))
    zips = zip_counties(zip_county_raw, states)
    matched = zips.join(income, ["county_key", "state"])
    order = (["county", "avg_income"] if county_match == "full" else ["avg_income", "county"])
    return latest_by_key(matched.select("zip_code", "state", "county", "avg_income"),
                         "zip_code", order, tie_break=["state"]).select([f.name for f in INCOME.fields])


# -- business ---------------------------------------------------------------
def latest_listings(biz_raw: DataFrame) -> DataFrame:
    """Current state of every listing: its latest delivery, unfiltered."""
    return latest_by_key(biz_raw, "business_id", ["ingested_at"])


def is_curated_restaurant(states: Sequence[str] = SERVED_STATES, mark: str = RESTAURANT_MARK):
    """Predicate on a listing: open, in a served state (exact case) and a restaurant."""
    return ((F.col("is_open") == 1) & F.col("state").isin(list(states))
            & F.col("categories").contains(mark))


def curate_business(biz_raw: DataFrame, states: Sequence[str] = SERVED_STATES,
                    mark: str = RESTAURANT_MARK) -> DataFrame:
    """Open restaurants in the served states, from each listing's latest delivery."""
    return shape_business(latest_listings(biz_raw), states, mark)


def shape_business(current: DataFrame, states: Sequence[str] = SERVED_STATES, mark: str = RESTAURANT_MARK) -> DataFrame:
    """Business columns of the current listings that are open restaurants in the served states."""
    kept = current.where(F.coalesce(is_curated_restaurant(states, mark), F.lit(False)))
    return kept.select(
        F.col("business_id").alias("b_id"), "name", "city", "state",
        F.col("review_count").try_cast("int").alias("review_count"), "categories", "postal_code",
        "latitude", "longitude", price_range("attributes").alias("pricerange"),
        F.col("stars").cast("float").alias("b_stars"))


# -- users ------------------------------------------------------------------
def curate_users(member_raw: DataFrame) -> DataFrame:
    """One row per user from the latest delivered profile; no user is filtered out."""
    return shape_user(latest_by_key(member_raw, "user_id", ["ingested_at"]))


def shape_user(current: DataFrame) -> DataFrame:
    """User columns of the current profiles."""
    return current.select(
        "user_id", F.col("review_count").try_cast("int").alias("review_count"),
        iso_date_prefix("member_since").alias("member_since"),
        F.col("average_stars").cast("float").alias("average_stars"))


# -- reviews ----------------------------------------------------------------
def latest_reviews(review_raw: DataFrame) -> DataFrame:
    """Current version of every review: its latest delivery, all columns unchanged."""
    return latest_by_key(review_raw, "review_id", ["ingested_at"])


def review_targets(business: DataFrame, income: DataFrame) -> DataFrame:
    """Curated restaurants whose postal code has an income row: (business_id, zip_code)."""
    zips = income.select(F.col("zip_code").alias("postal_code")).distinct()
    return (business.select("b_id", "postal_code").join(zips, "postal_code", "left_semi")
            .select(F.col("b_id").alias("business_id"), F.col("postal_code").alias("zip_code")))


def shape_review(deliveries: DataFrame, targets: DataFrame) -> DataFrame:
    """Curated review columns for each delivery, plus ``_keep`` (passes the filters).

    A left join keeps deliveries that fail, so a later failing delivery can
    replace an earlier passing one in an incremental merge.
    """
    joined = deliveries.join(targets, "business_id", "left")
    return joined.select(
        "review_id", "business_id", "zip_code", "user_id", F.col("text").alias("review"),
        whole_stars("stars").alias("r_stars"), iso_date_prefix("date").alias("r_date"),
        F.col("ingested_at").alias("_ingested_at"), F.col("zip_code").isNotNull().alias("_keep"))


def reviews_to_store(deliveries: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows for a growing review table: curated columns of each delivery, but only key and time of those that fail."""
    kept = {c: F.when(F.col("_keep"), F.col(c)) for c in ("business_id", "zip_code", "user_id", "review", "r_stars", "r_date")}
    return shape_review(deliveries, targets).withColumns(kept)


def curate_reviews(review_raw: DataFrame, business: DataFrame, income: DataFrame) -> DataFrame:
    """Latest delivery of each review, kept when its restaurant is curated and its ZIP has income."""
    # Most reviews are of other places. Those go to the comparison of deliveries with their key and
    # time only, so that few texts are shuffled. The restaurants are few, whatever number of reviews they have.
    stored = reviews_to_store(review_raw, F.broadcast(review_targets(business, income)))
    return latest_by_key(stored, "review_id", ["_ingested_at"]).where("_keep").select(REVIEW.fieldNames())


# -- writing the tables -----------------------------------------------------
def review_table(spark: SparkSession, path: str, fmt: str = "parquet") -> BatchTable:
    """A review table that grows with the deliveries, for ``curate_reviews_incremental`` and the streams."""
    return BatchTable(spark, path, "review_id", REVIEW_STORED, ["_ingested_at"], fmt)


def read_reviews(table: BatchTable) -> DataFrame:
    """Curated review rows of a growing review table."""
    return table.read().where("_keep").select(REVIEW.fieldNames())


def save_curated(business: DataFrame, users: DataFrame, reviews: DataFrame, income: DataFrame, out: str,
                 fmt: str = "parquet") -> dict[str, DataFrame]:
    """Write the four curated tables under ``out`` in a format of the caller's choice, and read them back.

    Current ``reviews`` are matched against the stored business and income tables,
    so those are not computed a second time. Each table is replaced as a whole:
    a restaurant that has closed leaves them with its reviews.
    """
    out = out.rstrip("/")
    saved = {"income": save_table(income, f"{out}/income", "zip_code", fmt),
             "business": save_table(business, f"{out}/business", "b_id", fmt)}
    kept = shape_review(reviews, review_targets(saved["business"], saved["income"])).where("_keep")
    return saved | {"review": save_table(kept.select(REVIEW.fieldNames()), f"{out}/review", "review_id", fmt),
                    "user": save_table(users, f"{out}/user", "user_id", fmt)}


def run_curation(spark: SparkSession, biz_raw: DataFrame, member_raw: DataFrame, review_raw: DataFrame,
                 county_income_raw: DataFrame, zip_county_raw: DataFrame, out: str,
                 states: Sequence[str] = SERVED_STATES, county_match: str = "full", fmt: str = "parquet") -> DataFrame:
    """Curate all five inputs into the four keyed tables under ``out``.

    Returns (table_name, n_rows) read back from storage.
    """
    saved = save_curated(curate_business(biz_raw, states), curate_users(member_raw), latest_reviews(review_raw),
                         curate_income(county_income_raw, zip_county_raw, states, county_match), out, fmt)
    counts = [(name, saved[name].count()) for name in ("business", "user", "review", "income")]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def curate_reviews_incremental(spark: SparkSession, review_raw: DataFrame, business: DataFrame,
                               income: DataFrame, table: BatchTable, until: datetime | None = None) -> None:
    """Add the review deliveries that came since the last run to ``table``.

    The progress of earlier runs is the greatest delivery time in the table,
    which keeps key and time of rejected deliveries too. Rows from that time on
    are read, up to ``until`` (exclusive; a naive time is taken as UTC). The
    batch is named by where it starts, so a run that stopped half-way is
    replaced by its repetition, and running again without new deliveries
    changes nothing.
    """
    micros = F.unix_micros("ingested_at")
    start = table.rows().agg(F.max(F.unix_micros("_ingested_at"))).first()[0]
    batch = review_raw if start is None else review_raw.where(micros >= start)
    if until is not None:
        batch = batch.where(micros < _epoch_micros(until if until.tzinfo else until.replace(tzinfo=timezone.utc)))
    table.write(reviews_to_store(batch, review_targets(business, income)), f"from-{'start' if start is None else start}")


def _epoch_micros(t: datetime) -> int:
    delta = t - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds

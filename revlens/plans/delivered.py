"""Jobs that start from files as delivered: curation, its change feed, scoring and incremental runs.

Files hold JSON lines, malformed ones among them (see ``sources.delivered``).
Malformed lines are stored with their file and counted, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.keyed import latest_by_key
from revlens.plans import curation, deception
from revlens.plans.training import Training
from revlens.session import fresh_dir
from revlens.sources import delivered, raw
from revlens.sources.tables import BatchTable

REVIEW_COLUMNS = curation.REVIEW.fieldNames()
CURATED = [c for c in REVIEW_COLUMNS if c != "review_id"]


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(delivered.DELIVERY_LINES).parquet(f"{root.rstrip('/')}/delivery_lines.parquet")


def income_of(spark: SparkSession, root: str) -> DataFrame:
    landing = raw.Landing(spark, root)
    return curation.curate_income(landing.county_income_raw, landing.zip_county_raw)


# -- one run over all files ----------------------------------------------------
def curate_lines(lines: DataFrame, income: DataFrame, out: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Curate delivered lines into the four keyed tables under ``out``, in a format of the caller's choice.

    Malformed lines go to ``out``/malformed with their file, and their number
    per file to ``out``/malformed_counts. Everything is replaced, so running
    again, or with the files in another order, gives the same. Returns all six.
    """
    spark = lines.sparkSession
    checked = delivered.with_ids(lines)
    bad = checked.where("id is null").select("file", "kind", "delivered_at", "line")
    bad.write.format(fmt).mode("overwrite").save(f"{out}/malformed")
    bad = spark.read.schema(bad.schema).format(fmt).load(f"{out}/malformed")
    counts = bad.groupBy("file", "kind").agg(F.count(F.lit(1)).alias("n_malformed"))
    counts.write.format(fmt).mode("overwrite").save(f"{out}/malformed_counts")
    business, users, reviews = (delivered.current_records(checked, kind) for kind in delivered.KINDS)
    return {"malformed": bad,
            "malformed_counts": spark.read.schema(counts.schema).format(fmt).load(f"{out}/malformed_counts"),
            **curation.save_curated(curation.shape_business(business), curation.shape_user(users), reviews, income, out, fmt)}


def curate_files(spark: SparkSession, business: str, user: str, review: str, income: str, zips: str, out: str,
                 fmt: str = "parquet") -> dict[str, DataFrame]:
    """``curate_lines`` from the locations of the delivered files: three of JSON lines, two of CSV."""
    return curate_lines(delivered.read_files(spark, business, user, review),
                        curation.curate_income(raw.scan_headerless_csv(spark, income), raw.scan_header_csv(spark, zips)), out, fmt)


def score_files(spark: SparkSession, tables: str, split: DataFrame, model_path: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Train on ``split``, save the model, score the review table stored under ``tables`` and export it as CSV."""
    deception.train(split, model_path)
    return score_stored(spark, tables, model_path, out, fmt)


def score_stored(spark: SparkSession, tables: str, model_path: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Score the review table that an earlier run stored under ``tables`` with a saved model; export CSV to ``out``."""
    reviews = spark.read.schema(curation.REVIEW).format(fmt).load(f"{tables.rstrip('/')}/review")
    deception.export_csv(deception.score_reviews(reviews, deception.load_model(model_path)), out)
    return deception.read_export(spark, out)


# -- change feed -----------------------------------------------------------------
def listing_targets(listings: DataFrame, income: DataFrame, *extra: str) -> DataFrame:
    """(business_id, zip_code) and ``extra`` of listings; zip_code is null where reviews of the listing are not curated."""
    keys = [F.col(c) for c in extra]
    zips = income.select(F.col("zip_code").alias("postal_code"), F.lit(True).alias("_known")).distinct()
    kept = F.coalesce(curation.is_curated_restaurant(), F.lit(False)) & F.col("_known").isNotNull()
    return listings.join(zips, "postal_code", "left").select(
        "business_id", F.when(kept, F.col("postal_code")).alias("zip_code"), *keys)


def change_feed(lines: DataFrame, income: DataFrame) -> DataFrame:
    """Every change that each delivery makes to the curated review table.

    A review's versions and its restaurant's terms of curation both hold for a
    span of time. Where two spans overlap, the review is in the table; the
    changes are where such stretches begin, end or differ from the one before.
    """
    checked = delivered.with_ids(lines).where("id is not null")
    last = latest_by_key(checked, ["kind", "id", "delivered_at"], ["line_id"])
    at = Window.partitionBy("business_id").orderBy("ingested_at")
    terms = listing_targets(delivered.records(last, "business"), income, "ingested_at")
    first = F.row_number().over(at) == 1
    terms = (terms.withColumn("_new", first | ~F.lag("zip_code").over(at).eqNullSafe(F.col("zip_code"))).where("_new")
             .select("business_id", "zip_code", F.col("ingested_at").alias("_open"), F.lead("ingested_at").over(at).alias("_shut"))
             .where("zip_code is not null"))
    by_review = Window.partitionBy("review_id").orderBy("ingested_at")
    versions = delivered.records(last, "review").withColumn("_until", F.lead("ingested_at").over(by_review))
    spans = (versions.join(terms, "business_id")
             .where((F.coalesce(F.col("_until") > F.col("_open"), F.lit(True)))
                    & F.coalesce(F.col("_shut") > F.col("ingested_at"), F.lit(True)))
             .select("review_id", F.greatest("ingested_at", "_open").alias("since"), F.least("_until", "_shut").alias("until"),
                     F.struct("business_id", "zip_code", "user_id", F.col("text").alias("review"),
                              curation.whole_stars("stars").alias("r_stars"),
                              curation.iso_date_prefix("date").alias("r_date")).alias("row")))
    order = Window.partitionBy("review_id").orderBy("since")
    joined = F.coalesce(F.lag("until").over(order) == F.col("since"), F.lit(False))
    gone = F.col("until").isNotNull() & F.coalesce(F.lead("since").over(order) > F.col("until"), F.lit(True))
    change = F.when(~joined, "added").when(~F.lag("row").over(order).eqNullSafe(F.col("row")), "updated")
    nothing = F.lit(None).cast(spans.schema["row"].dataType)
    return (spans.select("review_id", F.filter(F.array(
                F.struct(F.col("since").alias("changed_at"), change.alias("change"), F.col("row")),
                F.struct(F.col("until").alias("changed_at"), F.when(gone, "removed").alias("change"), nothing.alias("row"))),
                lambda c: c["change"].isNotNull()).alias("changes"))
            .select("review_id", F.inline("changes"))
            .select("changed_at", "review_id", "change", "row.*"))


# -- incremental runs --------------------------------------------------------------
LISTED = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("_at", T.TimestampType()),
    T.StructField("_line", T.LongType()),
])
RECEIVED = T.StructType([f for f in curation.REVIEW.fields if f.name != "zip_code"] + LISTED.fields[2:])
CHANGED = T.StructType([*curation.REVIEW.fields, T.StructField("_keep", T.BooleanType()), T.StructField("_step", T.LongType())])


class ReviewStore:
    """A curated review table that follows both business and review files, step by step.

    ``listed`` holds what each listing means for its reviews, ``received`` all
    reviews, also those that wait for a listing, and ``curated`` the rows that
    each step adds, replaces or takes back. Steps are numbered upwards by the
    caller; repeating the last step replaces what it wrote.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        folder = folder.rstrip("/")
        self.spark = spark
        self.malformed = f"{folder}/malformed"
        self.fmt = fmt
        self.listed = BatchTable(spark, f"{folder}/listed", "business_id", LISTED, ["_at", "_line"], fmt)
        self.received = BatchTable(spark, f"{folder}/received", "review_id", RECEIVED, ["_at", "_line"], fmt)
        self.curated = BatchTable(spark, f"{folder}/curated", "review_id", CHANGED, ["_step"], fmt)

    def read(self) -> DataFrame:
        """The curated reviews as of the last step."""
        return self.curated.read().where("_keep").select(REVIEW_COLUMNS)

    def rejected(self, step: int) -> DataFrame:
        """The malformed lines that a step set aside, with their file."""
        return self.spark.read.schema(delivered.DELIVERY_LINES).format(self.fmt).load(f"{self.malformed}/batch={step}")

    def add(self, lines: DataFrame, income: DataFrame, step: int) -> None:
        """Take in delivered lines and bring the curated reviews up to date.

        Only reviews that came with these lines, and those of restaurants whose
        terms the lines changed, are looked at again.
        """
        name = f"{step}"
        checked = delivered.with_ids(lines)
        (checked.where("id is null").drop("id").write.format(self.fmt).mode("overwrite").save(f"{self.malformed}/batch={name}"))
        good = checked.where("id is not null")
        timed = {"_at": F.col("ingested_at"), "_line": F.col("line_id")}
        self.listed.write(listing_targets(delivered.records(good, "business").withColumns(timed), income, "_at", "_line"), name)
        self.received.write(delivered.records(good, "review").select(
            "review_id", "business_id", "user_id", F.col("text").alias("review"), curation.whole_stars("stars").alias("r_stars"),
            curation.iso_date_prefix("date").alias("r_date"), timed["_at"].alias("_at"), timed["_line"].alias("_line")), name)

        listed, received = self.listed.rows(), self.received.rows()
        age = F.struct("_at", "_line")
        terms = F.struct("zip_code")
        old = F.col("batch") != name
        moved = (listed.join(listed.where(~old).select("business_id").distinct(), "business_id", "left_semi")
                 .groupBy("business_id").agg(F.max_by(terms, age).alias("now"), F.max_by(terms, F.when(old, age)).alias("was"))
                 .where(~F.col("now").eqNullSafe(F.col("was"))).select("business_id"))
        ids = (received.where(~old).select("review_id")
               .unionByName(received.join(moved, "business_id", "left_semi").select("review_id")).distinct())
        current = latest_by_key(received.join(ids, "review_id", "left_semi"), "review_id", ["_at", "_line"])
        rows = current.join(self.listed.read().select("business_id", "zip_code"), "business_id", "left")
        keep = F.col("zip_code").isNotNull()
        self.curated.write(rows.select("review_id", *[F.when(keep, F.col(c)).alias(c) for c in CURATED], keep.alias("_keep"),
                                       F.lit(step).cast("long").alias("_step")), name)


# -- runners over a folder of landing tables ------------------------------------------
def delivery_file_report_at(spark: SparkSession, root: str) -> DataFrame:
    return delivered.file_report(read_lines(spark, root))


def curate_delivered_files_at(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Curate the delivered lines under ``root`` and return the review table."""
    return curate_lines(read_lines(spark, root), income_of(spark, root), out or fresh_dir(spark, "delivered"), fmt)["review"]


def curated_change_feed_at(spark: SparkSession, root: str) -> DataFrame:
    return change_feed(read_lines(spark, root), income_of(spark, root))


def score_delivered_files_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Curate, train and score in one run; tables, model, rejected training lines and export go to sub-folders of ``out``."""
    from revlens.sources import lines

    out = out or fresh_dir(spark, "delivered")
    curate_lines(read_lines(spark, root), income_of(spark, root), f"{out}/tables")
    landing = raw.Landing(spark, root)
    lines.line_rejects(landing.label_lines, landing.content_lines).write.mode("overwrite").parquet(f"{out}/training_rejects")
    return score_files(spark, f"{out}/tables", Training(spark, root).split, f"{out}/model", f"{out}/scored")

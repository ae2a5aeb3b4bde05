"""The project as it runs day to day: new files, stored tables and a saved model, one run after another.

A run reads only the lines delivered since the last one. What it needs of the
past is in its folder: the review table (``ReviewStore``) and the scored
reviews. It scores the reviews that it added or changed and no others.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.config import DECEPTIVE
from revlens.operators.keyed import latest_by_key
from revlens.plans import curation, deception
from revlens.plans.delivered import CURATED, ReviewStore, income_of, read_lines
from revlens.session import fresh_dir, work_dir
from revlens.sources.delivered import read_files
from revlens.sources.tables import BatchTable

SCORED = T.StructType([*curation.REVIEW.fields, T.StructField("prediction", T.DoubleType()),
                       T.StructField("_keep", T.BooleanType()), T.StructField("_step", T.LongType())])
RUN_SCHEMA = ("n_lines bigint, n_malformed bigint, n_added bigint, n_updated bigint, n_removed bigint, n_reviews bigint, "
              "n_deceptive bigint")


def step_changes(store: ReviewStore, step: int) -> DataFrame:
    """Reviews that a step added to, updated in or removed from the curated table, with ``change`` and their new values."""
    rows = store.curated.rows()
    new = rows.where(F.col("batch") == f"{step}")
    old = latest_by_key(rows.where(F.col("_step") < step).join(new.select("review_id"), "review_id", "left_semi"),
                        "review_id", ["_step"])
    both = new.select("review_id", *CURATED, "_keep", F.struct(*CURATED).alias("_new")).join(
        old.select("review_id", F.col("_keep").alias("_kept"), F.struct(*CURATED).alias("_old")), "review_id", "left")
    before = F.coalesce("_kept", F.lit(False))
    change = (F.when(F.col("_keep") & ~before, "added").when(~F.col("_keep") & before, "removed")
              .when(F.col("_keep") & ~F.col("_new").eqNullSafe(F.col("_old")), "updated"))
    return both.withColumn("change", change).where("change is not null").select("review_id", *CURATED, "change")


def run(lines: DataFrame, income: DataFrame, model: PipelineModel, folder: str, step: int, fmt: str = "parquet") -> DataFrame:
    """Take in newly delivered lines, score what changed, export all scored reviews as CSV, and report the run in one row.

    ``step`` numbers the runs upwards. Repeating the last one, whole or
    stopped anywhere, leaves the same tables and reports the same row.
    Tables under ``folder`` are stored as ``fmt``; the export is in ``folder``/export.
    """
    spark, folder = lines.sparkSession, folder.rstrip("/")
    store = ReviewStore(spark, f"{folder}/tables", fmt)
    scored = scored_table(spark, folder, fmt)
    store.add(lines, income, step)
    changes = step_changes(store, step)
    stamp = {"_keep": F.col("change") != "removed", "_step": F.lit(step)}
    judged = deception.score_reviews(changes.where("change <> 'removed'"), model).withColumns({"_keep": F.lit(True), "_step": F.lit(step)})
    gone = changes.where("change = 'removed'").withColumn("prediction", F.lit(None).cast("double")).withColumns(stamp)
    scored.write(judged.unionByName(gone.select(judged.columns)), f"{step}")
    deception.export_csv(read_scored(scored), f"{folder}/export")

    kinds = changes.groupBy().agg(*[F.count_if(F.col("change") == c).alias(f"n_{c}") for c in ("added", "updated", "removed")])
    after = read_scored(scored).agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("prediction") == DECEPTIVE).alias("n_deceptive"))
    report = (lines.count(), store.rejected(step).count(), *kinds.first(), *after.first())
    return spark.createDataFrame([report], RUN_SCHEMA)


def run_files(spark: SparkSession, business: str, user: str, review: str, income: DataFrame, model: PipelineModel, folder: str,
              step: int, fmt: str = "parquet") -> DataFrame:
    """``run`` from the locations of newly delivered JSON files."""
    work_dir(spark)
    lines = read_files(spark, business, user, review)
    # Plain numbers in the order of the lines, fixed before any table is written.
    numbered = lines.orderBy("line_id").withColumn("line_id", F.monotonically_increasing_id()).checkpoint()
    return run(numbered, income, model, folder, step, fmt)


def scored_table(spark: SparkSession, folder: str, fmt: str = "parquet") -> BatchTable:
    """The scored reviews under the folder of the runs, with the step that scored or removed each."""
    return BatchTable(spark, f"{folder.rstrip('/')}/scored", "review_id", SCORED, ["_step"], fmt)


def read_scored(table: BatchTable) -> DataFrame:
    """Current scored reviews."""
    return table.read().where("_keep").drop("_keep", "_step")


def scheduled_runs_at(spark: SparkSession, root: str, folder: str | None = None, fmt: str = "parquet") -> DataFrame:
    """One run for each calendar quarter (UTC) in which lines were delivered, oldest first; one row for each."""
    work_dir(spark)
    lines, folder = read_lines(spark, root), folder or fresh_dir(spark, "scheduled")
    income = income_of(spark, root).checkpoint()
    model = deception.load_model(deception.trained_model_path(spark, root))
    quarter = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("delivered_at") / 86_400).cast("int")), "quarter")
    days = [r[0] for r in lines.select(quarter.alias("q")).distinct().orderBy("q").collect()]
    reports = spark.createDataFrame([], f"quarter date, {RUN_SCHEMA}")
    for day in days:
        report = run(lines.where(quarter == F.lit(day)), income, model, folder, day.year * 4 + day.month // 3, fmt)
        reports = reports.unionByName(report.select(F.lit(day).alias("quarter"), "*"))
    return reports

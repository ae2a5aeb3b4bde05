"""Deceptive-review classifier: train, save, load, score, evaluate, and the analyses of its scores.

The saved ``PipelineModel`` holds every step: text cleaning (a
``SQLTransformer``), whitespace tokenising, 65,536-bucket term hashing, IDF
with the document frequencies of the training rows, and the logistic
regression. Scoring loads it and never refits, so a review's prediction
depends only on its own text. All stages are JVM operators; no Python runs
per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.config import DECEPTIVE, GENUINE, MAX_ITER, MIN_DOC_FREQ, NUM_HASH_FEATURES, SPLIT_BUCKETS
from revlens.functions.columns import SANITIZE_DROP, sanitize
from revlens.plans import ratings, reviewers, terms
from revlens.plans.inputs import Curated, curated_sql
from revlens.plans.training import PARSED_LINES_SQL, Training, oversample, split_bucket
from revlens.session import fresh_dir, work_dir

# L2 penalties to choose from, and folds to judge them on.
PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)
FOLDS = 5

# Reviews that people are asked to label at a time.
TO_LABEL = 1000

# Each step of a fit sums up a gradient of all features. Executors merge those of the
# partitions in so many levels, which leaves a handful for Spark's driver however many there are.
AGGREGATION_DEPTH = 5

# Training rows in a partition, at least, if there are enough.
FIT_ROWS = 10_000

# The model reads review text from this column.
TEXT = "text"

CLEAN_STATEMENT = (f"SELECT *, regexp_replace(coalesce({TEXT}, ''), '{SANITIZE_DROP}', '') AS clean_text "
                   "FROM __THIS__")


def deception_pipeline(num_features: int = NUM_HASH_FEATURES, min_doc_freq: int = MIN_DOC_FREQ,
                       max_iter: int = MAX_ITER, reg_param: float = 0.0) -> Pipeline:
    """Unfitted pipeline: clean, tokenise, hash, IDF, logistic regression (label 1.0 = genuine)."""
    return Pipeline(stages=[
        SQLTransformer(statement=CLEAN_STATEMENT),
        Tokenizer(inputCol="clean_text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
                           fitIntercept=True, threshold=0.5, aggregationDepth=AGGREGATION_DEPTH),
    ])


def training_rows(split: DataFrame) -> DataFrame:
    """Fit rows: train examples with deceptive ones oversampled, carrying their text."""
    return oversample(split).where(F.col("split") == "train").select("user_id", F.col("text").alias(TEXT), "label")


def fit_model(split: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on the oversampled train rows of ``split`` (rows of train_test_split with text).

    The fit rows are persisted while the iterative fit runs, then released.
    """
    rows = training_rows(split).persist()
    try:
        return deception_pipeline(**params).fit(rows.coalesce(-(-rows.count() // FIT_ROWS) or 1))
    finally:
        rows.unpersist()


def train(split: DataFrame, model_path: str, **params) -> PipelineModel:
    """Fit the model and save it to ``model_path``, replacing an earlier one."""
    model = fit_model(split, **params)
    model.write().overwrite().save(model_path)
    return model


def load_model(model_path: str) -> PipelineModel:
    return PipelineModel.load(model_path)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (of genuine) and ``prediction`` to rows carrying ``text``."""
    out = model.transform(rows)
    return (out.withColumn("probability", vector_to_array("probability")[1])
            .drop("clean_text", "words", "tf", "features", "rawPrediction"))


def test_predictions(model: PipelineModel, split: DataFrame) -> DataFrame:
    """Predictions for the held-out users: user_id, label, probability of genuine, prediction."""
    test = split.where(F.col("split") == "test").select("user_id", F.col("text").alias(TEXT), "label")
    return predict(model, test).select("user_id", "label", "probability", "prediction")


def score_reviews(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """Curated reviews with review replaced by its sanitised text, plus prediction (1.0 genuine)."""
    scored = predict(model, reviews.withColumn(TEXT, F.col("review")))
    return scored.select("review_id", "business_id", "zip_code", "user_id", sanitize("review").alias("review"),
                         "r_stars", "r_date", "prediction")


SCORED_SCHEMA = ("review_id string, business_id string, zip_code string, user_id string, review string, "
                 "r_stars int, r_date date, prediction double")


def export_csv(scored: DataFrame, path: str, ordered: bool = False) -> None:
    """Write scored reviews as a CSV folder with a header, replacing earlier output.

    Text holding a separator, quote or line break is quoted with inner quotes
    doubled, so multi-line parsing reads the same values back; empty text is
    written as "" and null as nothing, so the two stay apart. ``ordered``
    range-partitions the rows by review_id, so the files read in key order.
    """
    if ordered:
        scored = scored.orderBy("review_id")
    (scored.write.mode("overwrite")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_export(spark: SparkSession, path: str, schema: str = SCORED_SCHEMA) -> DataFrame:
    """Read an exported CSV folder back with its schema, that of scored reviews by default.

    An unquoted empty field is null and a quoted one the empty string: the
    reader's null marker is set to a character no exported value contains,
    so only truly missing fields map to it.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("nullValue", "\u0000").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def evaluate(predictions: DataFrame, n_train: int) -> DataFrame:
    """n_train, n_test, ROC AUC (tied scores count one half) and accuracy of test predictions.

    AUC comes from Spark's distributed evaluator with no binning, which sorts
    scores across the cluster and integrates the exact ROC curve; auc and
    accuracy are null when the test rows hold only one class or none.
    """
    spark = predictions.sparkSession
    counts = predictions.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == GENUINE).alias("pos"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
    auc = accuracy = None
    if counts.pos and counts.n - counts.pos:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                                  metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(predictions))
        accuracy = float(counts.accuracy)
    return spark.createDataFrame([(int(n_train), int(counts.n), auc, accuracy)],
                                 "n_train bigint, n_test bigint, auc double, accuracy double")


def roc_auc(predictions: DataFrame) -> float | None:
    """Exact area under the ROC curve (ties count one half), or null when a class is missing."""
    if predictions.select("label").distinct().count() < 2:
        return None
    return float(BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC",
                                               numBins=0).evaluate(predictions))


def tune(split: DataFrame, model_path: str, penalties: Sequence[float] = PENALTIES, folds: int = FOLDS) -> DataFrame:
    """Choose the L2 penalty by cross-validation over the train users, refit with it on all of them and save the model.

    Copies of deceptive examples and document frequencies come from the other
    folds alone, so nothing of a fold is known to the model that it judges.
    Returns reg_param, n_folds, mean_auc and chosen.
    """
    spark = split.sparkSession
    work_dir(spark)
    fold = (F.floor(split_bucket("user_id") / SPLIT_BUCKETS) % folds).cast("int")
    train_rows = split.where(F.col("split") == "train").withColumn("fold", fold).checkpoint()
    scores: dict[float, list[float]] = {p: [] for p in penalties}
    for i in range(folds):
        rest, own = train_rows.where(F.col("fold") != i), train_rows.where(F.col("fold") == i)
        if min(rest.select("label").distinct().count(), own.select("label").distinct().count()) < 2:
            continue
        *shaping, _ = deception_pipeline().getStages()
        fitted = Pipeline(stages=shaping).fit(training_rows(rest))
        seen = fitted.transform(training_rows(rest)).select("features", "label").persist()
        unseen = fitted.transform(own.select(F.col("text").alias(TEXT), "label")).select("features", "label").persist()
        for penalty in penalties:
            model = deception_pipeline(reg_param=penalty).getStages()[-1].fit(seen)
            scores[penalty].append(roc_auc(model.transform(unseen)))
        seen.unpersist()
        unseen.unpersist()
    means = {p: sum(s) / len(s) if s else None for p, s in scores.items()}
    chosen = max(penalties, key=lambda p: (means[p] is not None, means[p] or 0.0, p))
    train(split, model_path, reg_param=chosen)
    return spark.createDataFrame([(float(p), len(scores[p]), means[p], p == chosen) for p in penalties],
                                 "reg_param double, n_folds int, mean_auc double, chosen boolean")


def deceptive_terms(examples: DataFrame, min_docs: int = MIN_DOC_FREQ) -> DataFrame:
    """Words of the training reviews with the documents of each label that hold them, and their log odds."""
    totals = examples.agg(*[F.count_if(F.col("label") == v).cast("double").alias(n) for v, n in ((DECEPTIVE, "_d"), (GENUINE, "_g"))])
    words = F.array_distinct(F.split(F.lower(sanitize("text")), r"\s+"))
    counted = (examples.select("label", F.explode(words).alias("term")).where(F.col("term") != "").groupBy("term").agg(
                   F.count_if(F.col("label") == DECEPTIVE).alias("n_deceptive"), F.count_if(F.col("label") == GENUINE).alias("n_genuine"))
               .where(F.col("n_deceptive") + F.col("n_genuine") >= min_docs))
    n = totals.first()

    def odds(count: str, total: float):
        return F.log((F.col(count) + 0.5) / (F.lit(total) - F.col(count) + 0.5))

    return counted.withColumn("log_odds", odds("n_deceptive", n["_d"]) - odds("n_genuine", n["_g"]))


DECEPTIVE_TERMS_SQL = curated_sql(PARSED_LINES_SQL + r"""
, words AS (
  SELECT DISTINCT user_id, label,
         unnest(regexp_split_to_array(lower(regexp_replace(text, '[^0-9A-Za-z ,]', '', 'g')), '\s+')) AS term
  FROM examples
), totals AS (SELECT count(*) FILTER (label = 0) AS d_all, count(*) FILTER (label = 1) AS g_all FROM examples),
counts AS (
  SELECT term, count(*) FILTER (label = 0) AS d, count(*) FILTER (label = 1) AS g FROM words WHERE term <> '' GROUP BY term
)
SELECT term, d AS n_deceptive, g AS n_genuine,
       ln((d + 0.5) / (d_all - d + 0.5)) - ln((g + 0.5) / (g_all - g + 0.5)) AS log_odds
FROM counts, totals WHERE d + g >= 5
""")


# -- analyses of scored reviews -------------------------------------------------
def business_deception_rate(scored: DataFrame) -> DataFrame:
    """Share of each restaurant's scored reviews predicted deceptive."""
    return (scored.groupBy("business_id").agg(
                F.count(F.lit(1)).alias("n_reviews"),
                F.count_if(F.col("prediction") == DECEPTIVE).alias("n_deceptive"))
            .withColumn("deceptive_share", F.col("n_deceptive") / F.col("n_reviews")))


def deceptive_vs_genuine(scored: DataFrame, high: int = 4, low: int = 2) -> DataFrame:
    """Per restaurant: high-star reviews flagged deceptive and low-star reviews judged genuine."""
    return scored.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if((F.col("r_stars") >= high) & (F.col("prediction") == DECEPTIVE)).alias("n_high_deceptive"),
        F.count_if((F.col("r_stars") <= low) & (F.col("prediction") == GENUINE)).alias("n_low_genuine"))


def genuine_rating_pattern(scored: DataFrame) -> DataFrame:
    """Yearly rating pattern per restaurant over reviews predicted genuine."""
    return ratings.yearly_pattern(scored.where(F.col("prediction") == GENUINE))


def user_deception_rate(scored: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Reviewers with at least ``min_reviews`` scored reviews and the share flagged deceptive."""
    return (scored.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
                F.count(F.lit(1)).alias("n_reviews"),
                F.count_if(F.col("prediction") == DECEPTIVE).alias("n_deceptive"),
                F.countDistinct("business_id").alias("n_businesses"))
            .where(F.col("n_reviews") >= min_reviews)
            .select("user_id", "n_reviews", "n_deceptive",
                    (F.col("n_deceptive") / F.col("n_reviews")).alias("deceptive_share"), "n_businesses"))


def genuine_star_shift(scored: DataFrame) -> DataFrame:
    """How each restaurant's mean stars move when reviews flagged deceptive are left out."""
    genuine = F.when(F.col("prediction") == GENUINE, F.col("r_stars"))
    return (scored.where(F.col("r_stars").isNotNull()).groupBy("business_id").agg(
                F.count(F.lit(1)).alias("n_rated"), F.avg("r_stars").alias("avg_all"),
                F.count(genuine).alias("n_genuine"), F.avg(genuine).alias("avg_genuine"))
            .withColumn("shift", F.col("avg_genuine") - F.col("avg_all")))


def hashed_tfidf(reviews: DataFrame, num_features: int = NUM_HASH_FEATURES,
                 min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Hashed TF-IDF vectors of curated reviews, document frequencies counted over those reviews."""
    features = Pipeline(stages=deception_pipeline(num_features, min_doc_freq).getStages()[:4])
    rows = reviews.select("review_id", F.col("review").alias(TEXT))
    out = features.fit(rows).transform(rows)
    return out.select("review_id", F.size("words").alias("n_words"), "features")


def dashboard_extract(scored: DataFrame, business: DataFrame, income: DataFrame, users: DataFrame) -> DataFrame:
    """One wide row for each scored review: its restaurant, local income and reviewer beside its stars and prediction.

    Reviews without a reviewer, or whose reviewer has no profile, stay with nulls.
    """
    places = business.select(F.col("b_id").alias("business_id"), "name", "city", "state", "categories", "pricerange", "b_stars")
    people = users.select("user_id", "member_since", "average_stars")
    wide = (scored.drop("review").join(places, "business_id", "left").join(income.select("zip_code", "avg_income"), "zip_code", "left")
            .join(people, "user_id", "left"))
    return wide.select([c.split()[0] for c in DASHBOARD_SCHEMA.split(", ")])


DASHBOARD_SCHEMA = ("review_id string, business_id string, name string, city string, state string, categories string, "
                    "pricerange int, b_stars float, zip_code string, avg_income int, user_id string, member_since date, "
                    "average_stars float, r_stars int, r_date date, prediction double")


def reviewer_risk_profile(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every sign of fake reviewing in one row per reviewer; reviewers without any sign are listed too."""
    copies = reviews.join(terms.copied_review_groups(reviews).select("review_id"), "review_id", "left_semi")
    signs = {"n_deceptive": scored.where(F.col("prediction") == DECEPTIVE), "n_burst_days": reviewers.same_day_reviewers(reviews),
             "n_copied": copies, "n_repeat_restaurants": reviewers.repeat_reviewers(reviews)}
    rows = reviews.select("user_id", F.lit("n_reviews").alias("sign"))
    for name, found in signs.items():
        rows = rows.unionByName(found.select("user_id", F.lit(name).alias("sign")))
    counted = rows.where("user_id is not null").groupBy("user_id").agg(
        *[F.count_if(F.col("sign") == n).alias(n) for n in ("n_reviews", *signs)])
    return counted.withColumn("n_signs", sum((F.col(n) > 0).cast("int") for n in signs))


def reviews_to_label(reviews: DataFrame, model: PipelineModel, k: int = TO_LABEL) -> DataFrame:
    """The ``k`` reviews on which the model is least sure, for people to label, closest to even odds first.

    Of copies only the least sure one is taken: reviews of one group of
    ``copied_review_groups``, or with the same cleaned text but for case.
    Reviews without any letter or digit are left out.
    """
    clean = F.lower(sanitize("review"))
    judged = (predict(model, reviews.select("review_id", F.col("review").alias(TEXT), clean.alias("_clean"))
                      .where(F.col("_clean").rlike("[0-9a-z]")))
              .select("review_id", "probability", F.abs(F.col("probability") - 0.5).alias("distance"), F.sha2("_clean", 256).alias("_same")))
    # Equal texts of a group are in it together, so a review is a copy by its group or by its text, never by both.
    groups = terms.copied_review_groups(reviews).select("review_id", "group_id")
    alone = F.when(F.col("group_id").isNull(), F.col("_same"))
    least = (judged.join(groups, "review_id", "left").groupBy("group_id", alone.alias("_alone"))
             .agg(F.min(F.struct("distance", "review_id", "probability")).alias("r")).select("r.*")
             .orderBy("distance", "review_id").limit(k))
    work_dir(reviews.sparkSession)
    ranked = least.withColumn("rank", F.row_number().over(Window.orderBy("distance", "review_id"))).checkpoint()
    # A list of the few ids, unlike a join, leaves other reviews out where they are read: their texts are not shuffled once more.
    chosen = reviews.where(F.col("review_id").isin([r["review_id"] for r in ranked.select("review_id").collect()]))
    return chosen.select("review_id", "review", "r_stars").join(ranked, "review_id").select(
        "rank", "review_id", "review", "r_stars", "probability")


# -- runners -------------------------------------------------------------------
_MODELS: dict[tuple[str, str], str] = {}


def trained_model_path(spark: SparkSession, root: str) -> str:
    """Train on the landing folder's training lines once per session and return the saved model's path."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _MODELS:
        path = fresh_dir(spark, "deception-model")
        train(Training(spark, root).split, path)
        _MODELS[key] = path
    return _MODELS[key]


def scored_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Curated reviews scored by the saved model (loaded, not refit)."""
    return score_reviews(Curated(spark, root).reviews, load_model(trained_model_path(spark, root)))


def train_deception_model_at(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train, save (overwriting ``model_path``) and return predictions for the held-out users."""
    split = Training(spark, root).split
    path = model_path or fresh_dir(spark, "deception-model")
    train(split, path)
    _MODELS[(spark.sparkContext.applicationId, root)] = path
    return test_predictions(load_model(path), split)


def score_reviews_at(spark: SparkSession, root: str, out: str | None = None,
                     model_path: str | None = None) -> DataFrame:
    """Score curated reviews with the model saved at ``model_path``, export CSV to ``out``, return the export.

    Without ``model_path`` the model is trained from the landing folder's
    training lines (once per session) and saved under the work folder.
    """
    out = out or fresh_dir(spark, "scored-reviews")
    path = model_path or trained_model_path(spark, root)
    export_csv(score_reviews(Curated(spark, root).reviews, load_model(path)), out)
    return read_export(spark, out)


def tune_deception_model_at(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    return tune(Training(spark, root).split, model_path or fresh_dir(spark, "tuned-model"))


def deceptive_terms_at(spark: SparkSession, root: str) -> DataFrame:
    return deceptive_terms(Training(spark, root).examples)


def deception_model_eval_at(spark: SparkSession, root: str) -> DataFrame:
    split = Training(spark, root).split
    model = load_model(trained_model_path(spark, root))
    n_train = training_rows(split).count()
    return evaluate(test_predictions(model, split), n_train)


def dashboard_extract_at(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the wide table as CSV to ``out`` and read it back."""
    c, out = Curated(spark, root), out or fresh_dir(spark, "dashboard")
    export_csv(dashboard_extract(scored_reviews(spark, root), c.business, c.income, c.users), out)
    return read_export(spark, out, DASHBOARD_SCHEMA)


def reviewer_risk_profile_at(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_risk_profile(scored_reviews(spark, root), Curated(spark, root).reviews)


def reviews_to_label_at(spark: SparkSession, root: str, k: int = TO_LABEL) -> DataFrame:
    return reviews_to_label(Curated(spark, root).reviews, load_model(trained_model_path(spark, root)), k)


def business_deception_rate_at(spark: SparkSession, root: str) -> DataFrame:
    return business_deception_rate(scored_reviews(spark, root))


def deceptive_vs_genuine_at(spark: SparkSession, root: str) -> DataFrame:
    return deceptive_vs_genuine(scored_reviews(spark, root))


def genuine_rating_pattern_at(spark: SparkSession, root: str) -> DataFrame:
    return genuine_rating_pattern(scored_reviews(spark, root))


def user_deception_rate_at(spark: SparkSession, root: str) -> DataFrame:
    return user_deception_rate(scored_reviews(spark, root))


def genuine_star_shift_at(spark: SparkSession, root: str) -> DataFrame:
    return genuine_star_shift(scored_reviews(spark, root))


def hashed_tfidf_at(spark: SparkSession, root: str) -> DataFrame:
    return hashed_tfidf(Curated(spark, root).reviews)

"""Training set for the deception model: labels attached to review texts, split and balanced.

Label and text lines are matched on (user, date), ignoring the product.
Instead of pairing every label line with every text line of a busy
(user, date) and reducing afterwards, each side is reduced per key first:
the smallest pair of a key is its smallest text paired with its smallest
label, so the result is the same without the many-to-many blow-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import DECEPTIVE, DECEPTIVE_COPIES, GENUINE, SPLIT_BUCKETS, SPLIT_SEED
from revlens.plans.inputs import curated_sql
from revlens.sources import lines
from revlens.sources.raw import Landing
from revlens.sources.tables import quarantined


def label_value(label: str = "label"):
    """Label line code to model label: -1 (deceptive) to 0.0, 1 (genuine) to 1.0."""
    return F.when(F.col(label) == -1, F.lit(DECEPTIVE)).otherwise(F.lit(GENUINE))


def training_examples(labels: DataFrame, texts: DataFrame) -> DataFrame:
    """One labelled review per user: the smallest (date, prod_id, text, label) pair on user and date."""
    text_min = texts.groupBy("user_id", "date").agg(F.min(F.struct("prod_id", "text")).alias("t"))
    label_min = labels.groupBy("user_id", "date").agg(F.min("label").alias("label"))
    pairs = text_min.join(label_min, ["user_id", "date"])
    best = pairs.groupBy("user_id").agg(
        F.min(F.struct("date", F.col("t.prod_id").alias("prod_id"), F.col("t.text").alias("text"),
                       "label")).alias("b"))
    return best.select("user_id", "b.date", "b.prod_id", "b.text", label_value("b.label").alias("label"))


def training_examples_by_product(labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Every (label line, text line) pair with equal user, product and date."""
    return (labels.join(texts, ["user_id", "prod_id", "date"])
            .select("user_id", "prod_id", "date", "text", label_value().alias("label")))


def split_bucket(key: str = "user_id", seed: int = SPLIT_SEED):
    """Stable bucket of a row: first 8 hex digits of md5('<seed>:<key>') as an integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def train_test_split(examples: DataFrame, seed: int = SPLIT_SEED, buckets: int = SPLIT_BUCKETS) -> DataFrame:
    """Add ``split``: 'test' for one bucket in ``buckets`` (by hashed user id), else 'train'."""
    return examples.withColumn(
        "split", F.when(split_bucket("user_id", seed) % buckets == 0, "test").otherwise("train"))


def oversample(split: DataFrame, copies: int = DECEPTIVE_COPIES) -> DataFrame:
    """Give each deceptive train row ``copies`` copies (copy = 1..copies); other rows one."""
    n = F.when((F.col("split") == "train") & (F.col("label") == DECEPTIVE), F.lit(copies)).otherwise(F.lit(1))
    return split.withColumn("copy", F.explode(F.sequence(F.lit(1), n)))


def label_join_conflicts(labels: DataFrame, texts: DataFrame) -> DataFrame:
    """(user, date) keys where matching on user and date alone pairs labels with other products' texts."""
    lab = labels.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("n_labels"),
        (F.min("label") != F.max("label")).alias("labels_disagree"))
    txt = texts.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("n_texts"))
    same = (labels.groupBy("user_id", "date", "prod_id").agg(F.count(F.lit(1)).alias("l"))
            .join(texts.groupBy("user_id", "date", "prod_id").agg(F.count(F.lit(1)).alias("c")),
                  ["user_id", "date", "prod_id"])
            .groupBy("user_id", "date").agg(F.sum(F.col("l") * F.col("c")).alias("n_same")))
    keys = lab.join(txt, ["user_id", "date"]).join(same, ["user_id", "date"], "left")
    n_pairs = F.col("n_labels") * F.col("n_texts")
    return (keys.select("user_id", "date", "n_labels", "n_texts", n_pairs.alias("n_pairs"),
                        (n_pairs - F.coalesce(F.col("n_same"), F.lit(0))).cast("bigint").alias("n_crossed"),
                        "labels_disagree")
            .where(F.col("n_crossed") > 0))


def label_rating_profile(labels: DataFrame) -> DataFrame:
    """Per label: rows, mean rating and counts per rounded star rating."""
    stars = F.floor(F.col("rating").cast("double") + 0.5)
    return labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"),
        *[F.count_if(stars == k).alias(f"n_{k}") for k in range(1, 6)])


# -- reference queries ---------------------------------------------------------
PARSED_LINES_SQL = """
, label_f AS (
  SELECT line, regexp_split_to_array(regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+') AS f
  FROM label_lines
), label_typed AS (
  SELECT line,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS prod_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[3] AS FLOAT) END
           AS rating,
         CASE WHEN f[4] IN ('-1', '1') THEN CAST(f[4] AS INTEGER) END AS label,
         CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(
           split_part(f[5], '-', 1) || '-' || lpad(split_part(f[5], '-', 2), 2, '0') || '-'
           || lpad(split_part(f[5], '-', 3), 2, '0') AS DATE) END AS date,
         len(f) >= 5 AND f[1] <> '' AS enough
  FROM label_f
), labels AS (
  SELECT user_id, prod_id, rating, label, date FROM label_typed
  WHERE enough AND user_id IS NOT NULL AND prod_id IS NOT NULL AND rating IS NOT NULL
    AND label IS NOT NULL AND date IS NOT NULL
), content_f AS (
  SELECT line, regexp_split_to_array(regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+') AS f
  FROM content_lines
), content_typed AS (
  SELECT line,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS prod_id,
         CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(
           split_part(f[3], '-', 1) || '-' || lpad(split_part(f[3], '-', 2), 2, '0') || '-'
           || lpad(split_part(f[3], '-', 3), 2, '0') AS DATE) END AS date,
         array_to_string(f[4:], ' ') AS text,
         len(f) >= 3 AND f[1] <> '' AS enough
  FROM content_f
), texts AS (
  SELECT user_id, prod_id, date, text FROM content_typed
  WHERE enough AND user_id IS NOT NULL AND prod_id IS NOT NULL AND date IS NOT NULL
), examples AS (
  SELECT user_id, date, prod_id, text, CASE WHEN label = -1 THEN 0.0 ELSE 1.0 END AS label FROM (
    SELECT l.user_id, l.date, t.prod_id, t.text, l.label FROM labels l JOIN texts t USING (user_id, date)
    QUALIFY row_number() OVER (PARTITION BY l.user_id ORDER BY l.date, t.prod_id, t.text, l.label) = 1)
), splits AS (
  SELECT user_id, label,
         CASE WHEN CAST(('0x' || substr(md5('100:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10 = 0
              THEN 'test' ELSE 'train' END AS split
  FROM examples
)
"""

PARSE_LABEL_LINES_SQL = curated_sql(PARSED_LINES_SQL + "SELECT * FROM labels")
PARSE_CONTENT_LINES_SQL = curated_sql(PARSED_LINES_SQL + "SELECT * FROM texts")
TRAINING_LINE_REJECTS_SQL = curated_sql(PARSED_LINES_SQL + """
SELECT 'label' AS source, line, count(*) AS n FROM label_typed
WHERE NOT coalesce(enough AND user_id IS NOT NULL AND prod_id IS NOT NULL AND rating IS NOT NULL
                   AND label IS NOT NULL AND date IS NOT NULL, false)
GROUP BY line
UNION ALL
SELECT 'content', line, count(*) FROM content_typed
WHERE NOT coalesce(enough AND user_id IS NOT NULL AND prod_id IS NOT NULL AND date IS NOT NULL, false)
GROUP BY line
""")
TRAINING_EXAMPLES_SQL = curated_sql(PARSED_LINES_SQL + "SELECT * FROM examples")
TRAINING_EXAMPLES_BY_PRODUCT_SQL = curated_sql(PARSED_LINES_SQL + """
SELECT user_id, prod_id, date, t.text, CASE WHEN l.label = -1 THEN 0.0 ELSE 1.0 END AS label
FROM labels l JOIN texts t USING (user_id, prod_id, date)
""")
TRAIN_TEST_SPLIT_SQL = curated_sql(PARSED_LINES_SQL + "SELECT * FROM splits")
OVERSAMPLE_TRAIN_SQL = curated_sql(PARSED_LINES_SQL + """
SELECT user_id, split, label, CAST(c AS INTEGER) AS copy
FROM splits, range(1, CASE WHEN split = 'train' AND label = 0.0 THEN 5 ELSE 2 END) AS r(c)
""")
LABEL_JOIN_CONFLICTS_SQL = curated_sql(PARSED_LINES_SQL + """
, lab AS (SELECT user_id, date, count(*) AS n_labels, count(DISTINCT label) > 1 AS labels_disagree
          FROM labels GROUP BY 1, 2),
  txt AS (SELECT user_id, date, count(*) AS n_texts FROM texts GROUP BY 1, 2),
  crossed AS (SELECT l.user_id, l.date, count(*) AS n_crossed
              FROM labels l JOIN texts t ON l.user_id = t.user_id AND l.date = t.date AND l.prod_id <> t.prod_id
              GROUP BY 1, 2)
SELECT lab.user_id, lab.date, n_labels, n_texts, n_labels * n_texts AS n_pairs, n_crossed, labels_disagree
FROM lab JOIN txt USING (user_id, date) JOIN crossed USING (user_id, date)
""")
LABEL_RATING_PROFILE_SQL = curated_sql(PARSED_LINES_SQL + """
SELECT label, count(*) AS n, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE floor(rating + 0.5) = 1) AS n_1, count(*) FILTER (WHERE floor(rating + 0.5) = 2) AS n_2,
       count(*) FILTER (WHERE floor(rating + 0.5) = 3) AS n_3, count(*) FILTER (WHERE floor(rating + 0.5) = 4) AS n_4,
       count(*) FILTER (WHERE floor(rating + 0.5) = 5) AS n_5
FROM labels GROUP BY 1
""")
PARSE_LEMMA_DICTIONARY_SQL = curated_sql("""
SELECT DISTINCT form, split_part(line, ' ', 1) AS lemma
FROM lemma_lines, unnest(string_split(substr(line, strpos(line, ' ') + 1), chr(9))) AS t(form)
WHERE strpos(line, ' ') > 0 AND form <> ''
""")
LEMMA_CONFLICTS_SQL = curated_sql("""
, dict AS (
  SELECT DISTINCT form, split_part(line, ' ', 1) AS lemma
  FROM lemma_lines, unnest(string_split(substr(line, strpos(line, ' ') + 1), chr(9))) AS t(form)
  WHERE strpos(line, ' ') > 0 AND form <> ''
)
SELECT form, list_sort(list(lemma)) AS lemmas, min(lemma) AS chosen
FROM dict GROUP BY form HAVING count(*) >= 2
""")


class Training:
    """Parsed training inputs from one folder of landing tables."""

    def __init__(self, spark: SparkSession, root: str):
        raw = Landing(spark, root)
        self.label_lines = raw.label_lines
        self.content_lines = raw.content_lines
        self.lemma_lines = raw.lemma_lines

    @property
    def labels(self) -> DataFrame:
        return lines.parse_label_lines(self.label_lines)

    @property
    def texts(self) -> DataFrame:
        return lines.parse_content_lines(self.content_lines)

    @property
    def examples(self) -> DataFrame:
        return training_examples(self.labels, self.texts)

    @property
    def split(self) -> DataFrame:
        return train_test_split(self.examples)


# -- runners -------------------------------------------------------------------
def parse_label_lines_at(spark: SparkSession, root: str) -> DataFrame:
    t = Training(spark, root)
    quarantined(lines.label_line_rejects(t.label_lines), "label-line-rejects")
    return t.labels


def parse_content_lines_at(spark: SparkSession, root: str) -> DataFrame:
    t = Training(spark, root)
    quarantined(lines.content_line_rejects(t.content_lines), "content-line-rejects")
    return t.texts


def parse_lemma_dictionary_at(spark: SparkSession, root: str) -> DataFrame:
    return lines.parse_lemma_lines(Training(spark, root).lemma_lines)


def lemma_conflicts(dictionary: DataFrame) -> DataFrame:
    """Forms listed under two or more lemmas, with the sorted lemmas and the one the term jobs use."""
    return (dictionary.groupBy("form").agg(F.array_sort(F.collect_set("lemma")).alias("lemmas"))
            .where(F.size("lemmas") >= 2)
            .select("form", "lemmas", F.col("lemmas")[0].alias("chosen")))


def lemma_conflicts_at(spark: SparkSession, root: str) -> DataFrame:
    return lemma_conflicts(lines.parse_lemma_lines(Training(spark, root).lemma_lines))


def training_line_rejects_at(spark: SparkSession, root: str) -> DataFrame:
    t = Training(spark, root)
    return quarantined(lines.line_rejects(t.label_lines, t.content_lines), "line-rejects")


def training_examples_at(spark: SparkSession, root: str) -> DataFrame:
    return Training(spark, root).examples


def training_examples_by_product_at(spark: SparkSession, root: str) -> DataFrame:
    t = Training(spark, root)
    return training_examples_by_product(t.labels, t.texts)


def train_test_split_at(spark: SparkSession, root: str) -> DataFrame:
    return Training(spark, root).split.select("user_id", "label", "split")


def oversample_train_at(spark: SparkSession, root: str) -> DataFrame:
    return oversample(Training(spark, root).split).select("user_id", "split", "label", "copy")


def label_join_conflicts_at(spark: SparkSession, root: str) -> DataFrame:
    t = Training(spark, root)
    return label_join_conflicts(t.labels, t.texts)


def label_rating_profile_at(spark: SparkSession, root: str) -> DataFrame:
    return label_rating_profile(Training(spark, root).labels)

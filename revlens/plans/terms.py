"""Term jobs over curated review text: cleaning, tokens, TF-IDF, term profiles and near duplicates.

Counting always runs on exploded (document, term) rows with partial
aggregation. Ranking keeps the top k per restaurant with a window that Spark
limits per partition before the shuffle. The one job that does gather a
restaurant's texts into one row, ``business_corpus``, exists because a
per-business document is its output; nothing else is derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.config import ENGLISH_STOP_WORDS, MIN_DOC_FREQ, TOP_TERMS
from revlens.functions.columns import sanitize, whitespace_words, word_runs
from revlens.operators import text
from revlens.operators.similarity import similar_groups, similar_pairs
from revlens.plans.inputs import Curated, curated_sql
from revlens.session import work_dir
from revlens.sources import lines


def clean_review_text(reviews: DataFrame) -> DataFrame:
    """Review text with every character other than ASCII letters, digits, space and comma deleted."""
    return reviews.select("review_id", sanitize("review").alias("clean"))


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """The classifier's words of each review: sanitised, lower-cased, split at single spaces."""
    # Two projections, so the sanitised text is computed once per review.
    clean = reviews.select("review_id", sanitize("review").alias("_clean"))
    return clean.select("review_id", whitespace_words("_clean").alias("words"))


def tfidf_terms(reviews: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """TF-IDF of plain words per review: idf = ln((N + 1) / (df + 1)), 0 below ``min_doc_freq``."""
    words = tokenize_reviews(reviews)
    # N as a scalar subquery: planned with the main query, so the curated
    # reviews feed both without a separate action.
    n_docs = reviews.agg(F.count(F.lit(1))).scalar()
    tf = (words.select("review_id", F.explode("words").alias("term"))
          .groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = (words.select(F.explode(F.array_distinct("words")).alias("term"))
          .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    idf = F.when(F.col("df") >= min_doc_freq,
                 F.log((n_docs + 1) / (F.col("df") + 1))).otherwise(F.lit(0.0))
    return (tf.join(df, "term").withColumn("idf", idf)
            .select("review_id", "term", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")))


def business_corpus(reviews: DataFrame) -> DataFrame:
    """Each restaurant's non-null review texts in review_id order, and joined with ', '.

    This gathers a whole restaurant into one row by definition; it is offered
    for callers who need the document itself and is never used for counting.
    """
    keep = F.when(F.col("review").isNotNull(), F.struct("review_id", "review"))
    grouped = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.array_sort(F.collect_list(keep)).alias("_r"))
    texts = F.transform("_r", lambda r: r["review"])
    return grouped.select("business_id", "n_reviews", texts.alias("reviews"),
                          F.array_join(texts, ", ").alias("document"))


# Texts on a page of a restaurant's document.
PAGE_TEXTS = 1000


def business_corpus_pages(reviews: DataFrame, page_texts: int = PAGE_TEXTS) -> DataFrame:
    """Each restaurant's non-null texts in review_id order, in pages of ``page_texts`` texts; the last may be shorter.

    Joining the documents of a restaurant's pages with ', ' gives its whole
    ``business_corpus`` document. Texts are range-partitioned on (business_id,
    review_id), so a restaurant with millions of reviews spans many partitions.
    A text's place is its place within its partition plus the restaurant's
    texts in earlier ones, so no task handles a whole restaurant.
    """
    work_dir(reviews.sparkSession)
    texts = reviews.where(F.col("review").isNotNull()).select("business_id", "review_id", "review")
    # Stored, because a second run of the range partitioning may cut elsewhere.
    ranged = (texts.repartitionByRange("business_id", "review_id")
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("business_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("business_id", "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("business_id", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("business_id", "_part").orderBy("review_id")) - 1
    pages = (ranged.withColumn("_place", place).join(before, ["business_id", "_part"])
             .withColumn("page", F.expr(f"CAST((_before + _place) DIV {int(page_texts)} + 1 AS INT)"))
             .groupBy("business_id", "page")
             .agg(F.array_sort(F.collect_list(F.struct("review_id", "review"))).alias("_r")))
    on_page = F.transform("_r", lambda r: r["review"])
    return pages.select("business_id", "page", F.size("_r").alias("n_texts"), on_page.alias("reviews"),
                        F.array_join(on_page, ", ").alias("document"))


def term_counts(reviews: DataFrame, dictionary: DataFrame, stop_words: Sequence[str] | None = None,
                ) -> DataFrame:
    """(business_id, term, n): lemmatised, non-stop-word term counts per restaurant."""
    return (text.term_rows(reviews, dictionary, stop_words)
            .groupBy("business_id", "term").agg(F.count(F.lit(1)).alias("n")))


def top_terms(counts: DataFrame, k: int = TOP_TERMS, by: Sequence[str] = ("business_id",)) -> DataFrame:
    """The ``k`` most frequent terms per group (ties by term), with weight = n / the group's top n."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy(F.desc("n"), F.asc("term"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(*by, F.col("rank").cast("int"), "term", "n",
                      (F.col("n") / F.max("n").over(Window.partitionBy(*by))).alias("weight"))


def busiest_business(reviews: DataFrame) -> DataFrame:
    """The restaurant with the most curated reviews (ties: smallest id), as a one-row DataFrame."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("business_id")).limit(1).select("business_id")


def top_terms_for(reviews: DataFrame, dictionary: DataFrame, business_ids: Sequence[str] | DataFrame | None = None,
                  k: int = TOP_TERMS) -> DataFrame:
    """Term profile of chosen restaurants (default: the busiest one). Unknown ids give no rows."""
    if business_ids is None:
        chosen = reviews.join(busiest_business(reviews), "business_id", "left_semi")
    elif isinstance(business_ids, DataFrame):
        chosen = reviews.join(business_ids.select("business_id"), "business_id", "left_semi")
    else:
        chosen = reviews.where(F.col("business_id").isin(list(business_ids)))
    return top_terms(term_counts(chosen, dictionary), k)


def top_terms_by_state(business: DataFrame, reviews: DataFrame, dictionary: DataFrame, k: int = TOP_TERMS,
                       ) -> DataFrame:
    """Term profile per served state and review year: the ``k`` most frequent terms, for regional word clouds.

    Terms are made exactly as for restaurant profiles; reviews without a date
    are left out. Counting is a partial aggregation on (state, year, term).
    """
    states = business.select(F.col("b_id").alias("business_id"), "state")
    dated = (reviews.where(F.col("r_date").isNotNull()).join(states, "business_id")
             .withColumn("year", F.year("r_date")))
    counts = (text.term_rows(dated, dictionary, keep=("state", "year"))
              .groupBy("state", "year", "term").agg(F.count(F.lit(1)).alias("n")))
    return top_terms(counts, k, by=("state", "year"))


def lemmatize_terms(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every distinct token of curated reviews with its lemma, dictionary hit and occurrences."""
    counts = (text.token_rows(reviews, keep=()).groupBy("token")
              .agg(F.count(F.lit(1)).alias("n")))
    return text.lemmatize(counts, dictionary).select("token", "lemma", "in_dictionary", "n")


def approx_top_terms(reviews: DataFrame, dictionary: DataFrame, support: float = 0.01) -> DataFrame:
    """Terms holding at least ``support`` of all term occurrences, with their counts.

    Counts are exact: a distributed partial aggregation keeps one counter per
    distinct term in each task and spills beyond memory, which already meets
    the heavy-hitter guarantees (all terms at or above the support, none
    below half of it, zero count error) in one pass over the reviews.
    """
    counts = text.term_rows(reviews, dictionary, keep=()).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(support) * total).select("term", F.col("n").alias("n_est"))


def compared_words() -> Column:
    """Words by which reviews are compared."""
    return word_runs(F.lower(sanitize("review"))).alias("words")


def copied_review_groups(reviews: DataFrame, threshold: float = 0.9, min_words: int = 5) -> DataFrame:
    """Reviews with nearly the same text as another one, in connected groups with their reviews, users and restaurants.

    Links are those of ``near_duplicate_reviews``, but pairs of copies are never listed.
    """
    docs = reviews.select("review_id", "user_id", "business_id", compared_words())
    members = similar_groups(docs, "review_id", "words", threshold, min_words, ("user_id", "business_id")).checkpoint()
    # Distinct users and restaurants are counted from distinct pairs, so a huge group is not gathered in one task.
    kinds = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("user_id", "business_id")]))
    distinct = (members.select("group", kinds.alias("k")).select("group", "k.*").where("value is not null").distinct()
                .groupBy("group").agg(F.count_if(F.col("kind") == "user_id").alias("n_users"),
                                      F.count_if(F.col("kind") == "business_id").alias("n_businesses")))
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n_reviews")).join(distinct, "group")
    return members.select(F.col("id").alias("review_id"), "group").join(sizes, "group").select(
        "review_id", F.col("group").alias("group_id"), "n_reviews", "n_users", "n_businesses")


def near_duplicate_reviews(reviews: DataFrame, threshold: float = 0.9, min_words: int = 5) -> DataFrame:
    """Pairs of different reviews whose lower-cased word sets have Jaccard similarity >= ``threshold``."""
    docs = reviews.select("review_id", "business_id", compared_words())
    pairs = similar_pairs(docs, "review_id", "words", threshold, min_words, carry=("business_id",))
    return pairs.select(F.col("id_a").alias("review_id_a"), F.col("id_b").alias("review_id_b"),
                        "business_id_a", "business_id_b", "jaccard")


# -- reference queries ---------------------------------------------------------
_STOP_WORDS_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)

_TERMS_SQL = f"""
, dict AS (
  SELECT DISTINCT form, split_part(line, ' ', 1) AS lemma
  FROM lemma_lines, unnest(string_split(substr(line, strpos(line, ' ') + 1), chr(9))) AS t(form)
  WHERE strpos(line, ' ') > 0 AND form <> ''
), lookup AS (SELECT form, min(lemma) AS lemma FROM dict GROUP BY form),
toks AS (
  SELECT business_id, unnest(regexp_extract_all(
           regexp_replace(coalesce(review, ''), '[^0-9A-Za-z ,]', '', 'g'), '[0-9A-Za-z]+')) AS token
  FROM reviews
), terms AS (
  SELECT business_id, coalesce(l.lemma, t.token) AS term FROM toks t LEFT JOIN lookup l ON t.token = l.form
), kept AS (SELECT * FROM terms WHERE lower(term) NOT IN ({_STOP_WORDS_SQL})),
counts AS (SELECT business_id, term, count(*) AS n FROM kept GROUP BY 1, 2),
ranked AS (
  SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY n DESC, term) AS INTEGER) AS rank,
         term, n, n / max(n) OVER (PARTITION BY business_id) AS weight
  FROM counts
)
"""

_WORDS_SQL = """
, cleaned AS (
  SELECT review_id, lower(regexp_replace(coalesce(review, ''), '[^0-9A-Za-z ,]', '', 'g')) AS s FROM reviews
), words AS (
  SELECT review_id, CASE WHEN s <> '' AND rtrim(s, ' ') = '' THEN CAST([] AS VARCHAR[])
                         ELSE string_split(rtrim(s, ' '), ' ') END AS words
  FROM cleaned
)
"""

CLEAN_REVIEW_TEXT_SQL = curated_sql("""
SELECT review_id, regexp_replace(review, '[^0-9A-Za-z ,]', '', 'g') AS clean FROM reviews
""")
TOKENIZE_REVIEWS_SQL = curated_sql(_WORDS_SQL + "SELECT review_id, words FROM words")
TFIDF_TERMS_SQL = curated_sql(_WORDS_SQL + """
, tf AS (SELECT review_id, term, count(*) AS tf FROM (SELECT review_id, unnest(words) AS term FROM words) GROUP BY 1, 2),
  df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
  n AS (SELECT count(*) AS n FROM reviews)
SELECT review_id, term, tf, df,
       CASE WHEN df >= 5 THEN ln((n.n + 1) / (df + 1)) ELSE 0.0 END AS idf,
       tf * CASE WHEN df >= 5 THEN ln((n.n + 1) / (df + 1)) ELSE 0.0 END AS tfidf
FROM tf JOIN df USING (term), n
""")
BUSINESS_CORPUS_SQL = curated_sql("""
SELECT business_id, count(*) AS n_reviews,
       coalesce(list(review ORDER BY review_id) FILTER (WHERE review IS NOT NULL), CAST([] AS VARCHAR[])) AS reviews,
       coalesce(string_agg(review, ', ' ORDER BY review_id), '') AS document
FROM reviews GROUP BY 1
""")
TERM_COUNTS_ALL_SQL = curated_sql(_TERMS_SQL + "SELECT * FROM counts")
TOP_TERMS_ALL_SQL = curated_sql(_TERMS_SQL + "SELECT * FROM ranked WHERE rank <= 100")
TOP_TERMS_BUSINESS_SQL = curated_sql(_TERMS_SQL + """
SELECT * FROM ranked WHERE rank <= 100 AND business_id = (
  SELECT business_id FROM reviews GROUP BY 1 ORDER BY count(*) DESC, business_id LIMIT 1)
""")
TOP_TERMS_BY_STATE_SQL = curated_sql(_TERMS_SQL + f"""
, state_toks AS (
  SELECT b.state, CAST(year(r.r_date) AS INTEGER) AS year, unnest(regexp_extract_all(
           regexp_replace(coalesce(r.review, ''), '[^0-9A-Za-z ,]', '', 'g'), '[0-9A-Za-z]+')) AS token
  FROM reviews r JOIN business b ON r.business_id = b.b_id WHERE r.r_date IS NOT NULL
), state_terms AS (
  SELECT state, year, coalesce(l.lemma, t.token) AS term FROM state_toks t LEFT JOIN lookup l ON t.token = l.form
), state_counts AS (
  SELECT state, year, term, count(*) AS n FROM state_terms
  WHERE lower(term) NOT IN ({_STOP_WORDS_SQL}) GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT state, year,
         CAST(row_number() OVER (PARTITION BY state, year ORDER BY n DESC, term) AS INTEGER) AS rank,
         term, n, n / max(n) OVER (PARTITION BY state, year) AS weight
  FROM state_counts) WHERE rank <= 100
""")
LEMMATIZE_TERMS_SQL = curated_sql(_TERMS_SQL + """
SELECT t.token, coalesce(l.lemma, t.token) AS lemma, l.form IS NOT NULL AS in_dictionary, count(*) AS n
FROM toks t LEFT JOIN lookup l ON t.token = l.form GROUP BY 1, 2, 3
""")
APPROX_TOP_TERMS_SQL = curated_sql(_TERMS_SQL + """
, totals AS (SELECT term, count(*) AS n FROM kept GROUP BY 1)
SELECT term, n AS n_est FROM totals WHERE n >= 0.01 * (SELECT sum(n) FROM totals)
""")
NEAR_DUPLICATE_REVIEWS_SQL = curated_sql("""
, sets AS (
  SELECT review_id, business_id, list_distinct(regexp_extract_all(
           lower(regexp_replace(coalesce(review, ''), '[^0-9A-Za-z ,]', '', 'g')), '[0-9A-Za-z]+')) AS w
  FROM reviews
), sized AS (SELECT *, len(w) AS n FROM sets WHERE len(w) >= 5)
SELECT a.review_id AS review_id_a, b.review_id AS review_id_b, a.business_id AS business_id_a,
       b.business_id AS business_id_b,
       len(list_intersect(a.w, b.w)) / (a.n + b.n - len(list_intersect(a.w, b.w))) AS jaccard
FROM sized a JOIN sized b ON a.review_id < b.review_id AND b.n * 10 >= a.n * 9 AND a.n * 10 >= b.n * 9
WHERE len(list_intersect(a.w, b.w)) * 10 >= 9 * (a.n + b.n - len(list_intersect(a.w, b.w)))
""")


# -- runners -------------------------------------------------------------------
def _dictionary(c: Curated) -> DataFrame:
    return lines.parse_lemma_lines(c.raw.lemma_lines)


def clean_review_text_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_review_text(Curated(spark, root).reviews)


def tokenize_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    return tokenize_reviews(Curated(spark, root).reviews)


def tfidf_terms_at(spark: SparkSession, root: str) -> DataFrame:
    return tfidf_terms(Curated(spark, root).reviews)


def business_corpus_at(spark: SparkSession, root: str) -> DataFrame:
    return business_corpus(Curated(spark, root).reviews)


def business_corpus_pages_at(spark: SparkSession, root: str) -> DataFrame:
    return business_corpus_pages(Curated(spark, root).reviews)


def term_counts_all_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return term_counts(c.reviews, _dictionary(c))


def top_terms_all_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return top_terms(term_counts(c.reviews, _dictionary(c)))


def top_terms_business_at(spark: SparkSession, root: str, business_ids: Sequence[str] | None = None,
                          ) -> DataFrame:
    c = Curated(spark, root)
    return top_terms_for(c.reviews, _dictionary(c), business_ids)


def top_terms_by_state_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return top_terms_by_state(c.business, c.reviews, _dictionary(c))


def lemmatize_terms_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return lemmatize_terms(c.reviews, _dictionary(c))


def lemma_dictionary_at(spark: SparkSession, root: str) -> DataFrame:
    return _dictionary(Curated(spark, root))


def approx_top_terms_at(spark: SparkSession, root: str) -> DataFrame:
    c = Curated(spark, root)
    return approx_top_terms(c.reviews, _dictionary(c))


def copied_review_groups_at(spark: SparkSession, root: str) -> DataFrame:
    return copied_review_groups(Curated(spark, root).reviews)


def near_duplicate_reviews_at(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_reviews(Curated(spark, root).reviews)

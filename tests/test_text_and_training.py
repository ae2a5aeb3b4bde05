"""Text operators and training-line parsing on hand-built rows."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from revlens.functions.columns import sanitize, whitespace_words
from revlens.plans import terms, training
from revlens.sources import lines


def test_sanitize_deletes_rather_than_replaces(spark):
    df = spark.createDataFrame([("Great food!\nDon't miss the crème, 10/10",), (None,)], "t string")
    got = [r.c for r in df.select(sanitize("t").alias("c")).collect()]
    assert got == ["Great foodDont miss the crme, 1010", None]


def test_whitespace_words_cases(spark):
    df = spark.createDataFrame([(" A  b\tC  ",), ("",), ("  ",), (None,)], "t string")
    got = [r.w for r in df.select(whitespace_words(sanitize("t")).alias("w")).collect()]
    assert got == [["", "a", "", "bc"], [""], [], [""]]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab ,Z9", max_size=12), min_size=1, max_size=8))
def test_whitespace_words_equal_ml_tokenizer(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    ours = {r.i: r.w for r in df.select("i", whitespace_words("t").alias("w")).collect()}
    ml = {r.i: r.words for r in Tokenizer(inputCol="t", outputCol="words").transform(df).collect()}
    assert ours == ml


def test_tfidf_minimum_document_frequency(spark):
    docs = []
    for i in range(8):
        words = ["every"] + (["five"] if i < 5 else []) + (["four"] if i < 4 else [])
        docs.append((f"r{i}", " ".join(words)))
    reviews = spark.createDataFrame(docs, "review_id string, review string")
    idf = {r.term: r.idf for r in terms.tfidf_terms(reviews).select("term", "idf").distinct().collect()}
    assert idf["every"] == 0.0
    assert math.isclose(idf["five"], math.log(9 / 6))
    assert idf["four"] == 0.0


def test_term_profile_example(spark):
    reviews = spark.createDataFrame(
        [("r1", "b1", "The tacos were great, great salsa"), ("r2", "b1", "Great taco, don't miss"),
         ("r3", "b2", None)],
        "review_id string, business_id string, review string")
    dictionary = spark.createDataFrame([("tacos", "taco"), ("were", "be")], "form string, lemma string")
    got = [(r.rank, r.term, r.n) for r in terms.top_terms_for(reviews, dictionary, ["b1"]).orderBy("rank").collect()]
    assert got == [(1, "great", 2), (2, "taco", 2), (3, "Great", 1), (4, "dont", 1), (5, "miss", 1), (6, "salsa", 1)]
    assert terms.top_terms_for(reviews, dictionary, ["unknown"]).count() == 0
    assert terms.top_terms_for(reviews, dictionary, ["b2"]).count() == 0


def test_lemma_dictionary_parsing(spark):
    raw = spark.createDataFrame([("go goes\twent\t",), ("",), ("be were\tis",), ("nospace",), ("go2 went",)],
                                "line string")
    pairs = sorted(tuple(r) for r in lines.parse_lemma_lines(raw).collect())
    assert pairs == [("goes", "go"), ("is", "be"), ("went", "go"), ("went", "go2"), ("were", "be")]
    lookup = {r.form: r.lemma for r in lines.lemma_lookup(lines.parse_lemma_lines(raw)).collect()}
    assert lookup["went"] == "go"


def _training_inputs(spark):
    # Training lines made up for the test; 'junk', blank and impossible-date lines are deliberately corrupt.
    labels = spark.createDataFrame(
        [("7 1 5.0 -1 2014-01-05",), ("7 2 2.0 1 2014-01-05",), ("8 1 4.0 1 2014-1-6",), ("junk",),
         ("9\t3\t3.5\t1\t2014-02-31",), ("  10 4 2.0 1 2015-03-03 extra fields",), ("",)], "line string")
    texts = spark.createDataFrame(
        [("7 1 2014-01-05 Best   place ever",), ("7 2 2014-01-05 Slow service",), ("8 1 2014-1-6",), ("junk",),
         ("10\t4\t2015-3-3\tfine",), ("   ",)], "line string")
    return labels, texts


def test_parsing_and_rejects(spark):
    labels, texts = _training_inputs(spark)
    parsed = sorted(tuple(r) for r in lines.parse_label_lines(labels).collect())
    assert parsed == [(7, 1, 5.0, -1, dt.date(2014, 1, 5)), (7, 2, 2.0, 1, dt.date(2014, 1, 5)),
                      (8, 1, 4.0, 1, dt.date(2014, 1, 6)), (10, 4, 2.0, 1, dt.date(2015, 3, 3))]
    content = sorted(tuple(r) for r in lines.parse_content_lines(texts).collect())
    assert content == [(7, 1, dt.date(2014, 1, 5), "Best place ever"), (7, 2, dt.date(2014, 1, 5), "Slow service"),
                       (8, 1, dt.date(2014, 1, 6), ""), (10, 4, dt.date(2015, 3, 3), "fine")]
    rejects = sorted(tuple(r) for r in lines.line_rejects(labels, texts).collect())
    assert rejects == [("content", "   ", 1), ("content", "junk", 1), ("label", "", 1),
                       ("label", "9\t3\t3.5\t1\t2014-02-31", 1), ("label", "junk", 1)]


def test_label_joins(spark):
    labels, texts = _training_inputs(spark)
    lab, txt = lines.parse_label_lines(labels), lines.parse_content_lines(texts)
    examples = {r.user_id: r for r in training.training_examples(lab, txt).collect()}
    assert examples[7].label == 0.0 and examples[7].text == "Best place ever" and examples[7].prod_id == 1
    assert examples[8].label == 1.0 and examples[8].text == ""
    assert training.training_examples_by_product(lab, txt).count() == 4
    conflicts = [tuple(r) for r in training.label_join_conflicts(lab, txt).collect()]
    assert conflicts == [(7, dt.date(2014, 1, 5), 2, 2, 4, 2, True)]
    split = training.train_test_split(training.training_examples(lab, txt))
    over = training.oversample(split)
    for r in split.collect():
        n = over.where(F.col("user_id") == r.user_id).count()
        assert n == (4 if (r.split == "train" and r.label == 0.0) else 1)


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "user_id")
    a = {r.user_id: r.split for r in training.train_test_split(df).collect()}
    b = {r.user_id: r.split for r in training.train_test_split(df.repartition(7)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.07 < share < 0.13
    # The documented bucket of a known key.
    one = spark.createDataFrame([("r1",)], "user_id string")
    assert one.select(training.split_bucket("user_id")).first()[0] == 1848487711


def test_corpus_pages_concatenate_to_the_corpus(spark):
    # Review texts made up for the test; one restaurant holds most of them.
    rows = [(f"r{i:04d}", "hot" if i % 5 else f"b{i % 3}", None if i % 17 == 0 else f"text {i}") for i in range(400)]
    reviews = spark.createDataFrame(rows, "review_id string, business_id string, review string")
    whole = {r.business_id: r.document for r in terms.business_corpus(reviews).collect()}
    pages = terms.business_corpus_pages(reviews.repartition(5), page_texts=30).collect()
    assert sorted(r.n_texts for r in pages if r.business_id == "hot")[1:] == [30] * 10
    assert sorted(terms.business_corpus_pages(reviews.coalesce(1), page_texts=30).collect()) == sorted(pages)
    joined = {}
    for r in sorted(pages, key=lambda r: (r.business_id, r.page)):
        joined.setdefault(r.business_id, []).append(r.document)
    assert {b: ", ".join(d) for b, d in joined.items()} == {b: d for b, d in whole.items() if d}

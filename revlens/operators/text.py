"""Text operators for term profiles: tokens, lemmas and stop words, one row per term occurrence.

Terms are handled as exploded rows rather than per-document arrays, so
counting is an ordinary partial aggregation and a restaurant with millions
of reviews never becomes one large row. The lemma dictionary is a reference
list; it is broadcast only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import ENGLISH_STOP_WORDS
from revlens.functions.columns import sanitize, word_runs
from revlens.sources.lines import lemma_lookup


def token_rows(reviews: DataFrame, keep: Sequence[str] = ("business_id",), text: str = "review") -> DataFrame:
    """One row per token: maximal runs of ASCII letters and digits of the sanitised text."""
    return reviews.select(*keep, F.explode(word_runs(sanitize(text))).alias("token"))


def lemmatize(tokens: DataFrame, dictionary: DataFrame, token: str = "token") -> DataFrame:
    """Add ``lemma`` (smallest lemma of a matching form, else the token) and ``in_dictionary``."""
    lookup = lemma_lookup(dictionary).withColumnRenamed("form", token).withColumn("_hit", F.lit(True))
    joined = tokens.join(lookup, token, "left")
    return (joined.withColumn("in_dictionary", F.coalesce(F.col("_hit"), F.lit(False)))
            .withColumn("lemma", F.coalesce(F.col("lemma"), F.col(token))).drop("_hit"))


def drop_stop_words(terms: DataFrame, stop_words: Sequence[str] | None = None, term: str = "term") -> DataFrame:
    """Remove terms whose lower-case form is a stop word."""
    words = list(stop_words if stop_words is not None else ENGLISH_STOP_WORDS)
    return terms.where(~F.lower(F.col(term)).isin(words))


def term_rows(reviews: DataFrame, dictionary: DataFrame, stop_words: Sequence[str] | None = None,
              keep: Sequence[str] = ("business_id",)) -> DataFrame:
    """One row per term occurrence: tokens, lemmatised, stop words removed (case kept)."""
    tokens = token_rows(reviews, keep)
    terms = lemmatize(tokens, dictionary).select(*keep, F.col("lemma").alias("term"))
    return drop_stop_words(terms, stop_words)

"""Set-similarity self-join: all pairs of documents whose word sets have Jaccard >= t.

Exact search by parts of sets (after Deng, Li, Wen and Feng, "An Efficient
Partition Based Method for Exact Set Similarity Joins", PVLDB 2015). Similar
sets of a given size differ in at most d words. Words are dealt by hash into
d + 1 parts, so at least one part is the same in both sets. Candidates are only
pairs that have a part in common, and a part holds several words: even where
all words are frequent, few unlike sets meet. Of those, most are told apart by
64 bits that sum up each set.
Candidates are then verified exactly with array functions; no pair of the
whole corpus is ever enumerated, and nothing leaves the executors.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.graph import connected_components
from revlens.session import fresh_dir


def size_band(size: Column, threshold: float) -> Column:
    """Number of a set's size band; sets with Jaccard >= ``threshold`` are in the same band or in adjacent ones."""
    return F.floor(F.log(size.cast("double")) / band_width(threshold))


def band_width(threshold: float) -> float:
    return max(math.log(1 / threshold) * 1.001, 1e-6)  # a little wider than needed, against rounding


def parts_of(hashes: str, band: str, threshold: float) -> Column:
    """The words of each part of a set, as text, for pairs whose smaller set is in ``band``."""
    largest = F.exp((F.col(band) + 1) * band_width(threshold)) * (1 + 1e-9)
    parts = F.floor(largest * ((1 - threshold) / threshold) + 1e-6).cast("int") + 1
    # Sorted by part, with a null before each part, at which the joined text is cut.
    starts = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.struct(p.cast("long").alias("p"), F.lit(None).cast("long").alias("h")))
    words = F.transform(hashes, lambda h: F.struct(F.pmod(h, parts.cast("long")).alias("p"), h.alias("h")))
    joined = F.array_join(F.transform(F.array_sort(F.concat(starts, words)), lambda x: x["h"].cast("string")), " ", "|")
    return F.split(F.substr(joined, F.lit(2)), r"\|")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back; unlike a checkpoint, columns are packed."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def similar_sets(docs: DataFrame, id_col: str, words_col: str, threshold: float = 0.9, min_words: int = 1,
                 carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Documents with the key ``g`` of their word set, and pairs (``g_a``, ``g_b``, jaccard) of different similar sets.

    Copies share a key, so a text that is copied k times costs k rows here, not k * k.
    """
    t = Fraction(threshold).limit_denominator(1_000_000)
    num, den = t.numerator, t.denominator
    # Documents keyed by a SHA-256 digest of their sorted word set (collisions
    # are not a practical concern at 256 bits); written once, because the
    # search, the verification and the expansion read them.
    sorted_words = F.array_sort(F.array_distinct(words_col))
    # Filtered when read back: before, the filter would make the words a second time.
    members = written(docs.select(F.col(id_col).alias("id"), sorted_words.alias("w"), *carry)
                      .withColumn("g", F.unhex(F.sha2(F.array_join("w", "\u0001"), 256))), "word-sets").where(F.size("w") >= min_words)
    # The smallest set that can be similar to a different one is a word short of its partner.
    n = F.size("w")
    # Every set has many parts, so the search knows it by 64 bits of its key. Sets that share these are all verified.
    short = F.xxhash64("g")
    hashed = (members.where(n * den >= (n + 1) * num).select(short.alias("s"), n.alias("n"), F.transform("w", lambda x: F.xxhash64(x)).alias("h"))
              .withColumn("bits", F.expr("aggregate(h, 0L, (s, x) -> s ^ shiftleft(1L, cast(x & 63 as int)))")))
    # A set is compared as the smaller one in its own band, and as the larger one in the band of its smallest partner too.
    own, least = size_band(F.col("n"), num / den), size_band(F.ceil(F.col("n") * num / den), num / den)
    banded = hashed.withColumn("band", F.explode(F.array_distinct(F.array(own, least))))
    keys = (banded.select("s", "n", "bits", "band", F.posexplode(parts_of("h", "band", num / den)).alias("part", "held"))
            .select("s", "n", "bits", F.xxhash64("band", "part", "held").alias("key")))
    a, b = keys.alias("a"), keys.alias("b")
    both = F.col("a.n") + F.col("b.n")
    # Each bit tells whether the number of words with that hash is odd, so every bit that differs needs a word that differs.
    close = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) * (num + den) <= both * (den - num)
    cand = written(a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & (F.col("a.s") < F.col("b.s")) & close
                          & (F.col("b.n") * den >= F.col("a.n") * num) & (F.col("a.n") * den >= F.col("b.n") * num))
                   .select(F.col("a.s").alias("s_a"), F.col("b.s").alias("s_b")).distinct(), "similar-candidates")
    # Only the words of candidates are moved.
    asked = cand.select(F.explode(F.array("s_a", "s_b")).alias("s")).distinct()
    sets = written(members.select("g", "w", short.alias("s")).join(asked, "s", "left_semi").dropDuplicates(["g"]), "candidate-sets")
    words_a = sets.select(F.col("s").alias("s_a"), F.col("g").alias("g_a"), F.col("w").alias("w_a"))
    words_b = sets.select(F.col("s").alias("s_b"), F.col("g").alias("g_b"), F.col("w").alias("w_b"))
    inter = F.size(F.array_intersect("w_a", "w_b"))
    union = F.size(F.array_union("w_a", "w_b"))
    return members.drop("w"), (cand.join(words_a, "s_a").join(words_b, "s_b").where(inter * den >= union * num)
                               .select("g_a", "g_b", (inter / union).alias("jaccard")))


def similar_pairs(docs: DataFrame, id_col: str, words_col: str, threshold: float = 0.9,
                  min_words: int = 1, carry: tuple[str, ...] = ()) -> DataFrame:
    """Pairs (``id_a`` < ``id_b``) of documents with Jaccard(words) >= ``threshold``.

    ``words_col`` holds each document's words; repeats are ignored. Documents
    with fewer than ``min_words`` distinct words are skipped. Columns named in
    ``carry`` are returned for both sides with ``_a`` / ``_b`` suffixes.

    Documents with identical word sets (copies) are collapsed to one set
    first, so the prefix join and its verification run once per distinct
    set; the pairs are then expanded back to documents.
    """
    members, close = similar_sets(docs, id_col, words_col, threshold, min_words, carry)
    # Identical sets are pairs of their own (Jaccard 1).
    same = (members.groupBy("g").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .select(F.col("g").alias("g_a"), F.col("g").alias("g_b"), F.lit(1.0).alias("jaccard")))
    set_pairs = close.unionByName(same)
    left = members.select(F.col("id").alias("id_a"), F.col("g").alias("g_a"),
                          *[F.col(c).alias(f"{c}_a") for c in carry])
    right = members.select(F.col("id").alias("id_b"), F.col("g").alias("g_b"),
                           *[F.col(c).alias(f"{c}_b") for c in carry])
    both = (set_pairs.join(left, "g_a").join(right, "g_b")
            .where((F.col("g_a") != F.col("g_b")) | (F.col("id_a") < F.col("id_b"))))
    ordered = both.select(
        F.least("id_a", "id_b").alias("lo"), F.greatest("id_a", "id_b").alias("hi"),
        *[F.when(F.col("id_a") < F.col("id_b"), F.col(f"{c}_a")).otherwise(F.col(f"{c}_b")).alias(f"{c}_lo")
          for c in carry],
        *[F.when(F.col("id_a") < F.col("id_b"), F.col(f"{c}_b")).otherwise(F.col(f"{c}_a")).alias(f"{c}_hi")
          for c in carry],
        "jaccard")
    return (ordered.where(F.col("lo") < F.col("hi"))
            .select(F.col("lo").alias("id_a"), F.col("hi").alias("id_b"),
                    *[F.col(f"{c}_{s}").alias(f"{c}_{o}") for c in carry for s, o in (("lo", "a"), ("hi", "b"))],
                    "jaccard"))


def similar_groups(docs: DataFrame, id_col: str, words_col: str, threshold: float = 0.9, min_words: int = 1,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """``id``, ``carry`` and ``group`` of each document that is similar to another one.

    Groups are connected: a chain of similar documents is one group, named by
    its smallest id. Parameters are those of ``similar_pairs``.
    """
    members, close = similar_sets(docs, id_col, words_col, threshold, min_words, carry)
    labels = connected_components(close, "g_a", "g_b").withColumnRenamed("node", "g")
    placed = members.join(labels, "g", "left").select("id", *carry, F.coalesce("component", "g").alias("g"))
    groups = placed.groupBy("g").agg(F.min("id").alias("group"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return placed.join(groups, "g").select("id", *carry, "group")

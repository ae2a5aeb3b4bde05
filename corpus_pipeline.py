"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
as Parquet and read again as the next stage's docs. All stages but the last
return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import exact_dedup, language, near_dedup, packing, repeats
from revlens.llm.inputs import stored, table
from revlens.llm.tokens import tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any letter and fill in missing languages.

    Profiles are learned from the documents that have a language. If none has
    one, languages stay null.
    """
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct(*docs.columns).alias("row"))
    found = language.identify(rows, language.learn(docs), text="row.text", keep=("row",))
    known = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred"))
    filled = {"lang": F.coalesce("row.lang", known)}
    return found.select(*(filled.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all documents with equal texts, and one of repeated rows."""
    groups = exact_dedup.exact_duplicates(docs).where("kept")
    kept = groups.select(F.struct("doc_id", "text_sha256").alias("_key"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")
    return (docs.withColumn("_key", F.struct("doc_id", digest)).join(kept, "_key", "left_semi")
            .dropDuplicates(["_key"]).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, 80 % in common.

    Documents are told apart by id and text, and those with an id come first.
    """
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("seal")))
    dropped = near_dedup.near_duplicates(keyed, key="_key").where("not kept").select("_key")
    return keyed.join(dropped, "_key", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of more than 50 words that occur more than once; drop documents with nothing else."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    left = repeats.without_passages(docs.select("doc_id", "text", F.struct(*others).alias("row")), words=51)
    made = {"doc_id": F.col("doc_id"), "text": F.col("text"),
            "n_chars": F.when(F.col("cut"), F.length("text")).otherwise(F.col("row.n_chars"))}
    return (left.where(~F.col("cut") | F.col("text").rlike(r"\S"))
            .select(*((made[c] if c in made else F.col("row")[c]).alias(c) for c in docs.columns)))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 ids."""
    return packing.packed_columns(packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of fixed size and equal blocks get one integer name.
Adjacent names are then paired and the pairs named in turn, until each document
has a single name. Two documents have the same name exactly if their texts are
equal: names come from comparing contents, never from a hash alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.inputs import stored, table

BLOCK_BYTES = 4096


def cut_blocks(docs: DataFrame, block_bytes: int, block_hash=F.xxhash64) -> DataFrame:
    """A row for each block: document key, position, number of blocks, block bytes and their hash."""
    spans = F.expr(f"transform(sequence(0, greatest(octet_length(raw) - 1, 0) div {block_bytes}), "
                   f"i -> substring(raw, cast(i * {block_bytes} + 1 as int), {block_bytes}))")
    return (docs.select("key", F.posexplode(spans).alias("at", "block"),
                        (F.expr(f"greatest(octet_length(raw) - 1, 0) div {block_bytes}") + 1).alias("blocks"))
            .withColumn("hash", block_hash(F.col("block"))))


def tell_apart(blocks: DataFrame) -> DataFrame:
    """Replace block contents by (hash, variant), which differ whenever contents do.

    One aggregation compares all contents under each hash. Where they differ,
    the contents are numbered in sorted order; elsewhere the variant is 0.
    """
    clashes = stored(blocks.groupBy("hash").agg(F.min("block").alias("low"), F.max("block").alias("high"))
                     .where("low <> high").select("hash"), "block-clashes")
    if clashes.isEmpty():
        return blocks.select("key", "at", "blocks", "hash", F.lit(0).alias("variant"))
    mixed = blocks.join(clashes, "hash", "left_semi")
    variants = mixed.select("hash", "block").distinct().withColumn(
        "variant", F.row_number().over(Window.partitionBy("hash").orderBy("block")))
    return (blocks.join(clashes, "hash", "left_anti").withColumn("variant", F.lit(0)).drop("block")
            .unionByName(mixed.join(variants, ["hash", "block"]).drop("block"))
            .select("key", "at", "blocks", "hash", "variant"))


def give_names(rows: DataFrame, content: list[str]) -> DataFrame:
    """Replace the ``content`` columns by one integer, the same for equal contents only.

    The distinct contents are sorted and numbered; they are stored so that a
    task that runs again sees the same numbers.
    """
    names = stored(rows.select(*content).distinct().sortWithinPartitions(*content)
                   .withColumn("name", F.monotonically_increasing_id()), "block-names")
    return rows.join(names, content).drop(*content)


def name_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES, block_hash=F.xxhash64) -> DataFrame:
    """(key, level, name) for each distinct key of ``docs`` (key, raw); equal texts share level and name.

    Each level halves the names of a document, so the longest text needs as
    many levels as its block count has binary digits.
    """
    blocks = tell_apart(cut_blocks(docs, block_bytes, block_hash))
    rows = stored(give_names(blocks, ["hash", "variant"]), "block-rows")
    done, level = [], 0
    while True:
        done.append(rows.where("blocks = 1").select("key", F.lit(level).alias("level"), "name").distinct())
        rows = rows.where("blocks > 1")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, done)

        def side(odd: int) -> Column:
            return F.coalesce(F.max(F.when(F.col("at") % 2 == odd, F.col("name"))), F.lit(-1))

        pairs = (rows.groupBy("key", F.expr("cast(at div 2 as int)").alias("half"), "blocks")
                 .agg(side(0).alias("left"), side(1).alias("right"))
                 .select("key", F.col("half").alias("at"), F.expr("(blocks + 1) div 2").alias("blocks"),
                         "left", "right"))
        rows = stored(give_names(pairs, ["left", "right"]), "block-rows")
        level += 1


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with equal texts; the one with the largest key stays.

    Returns a row for each document: ``key``, keep_id, group_size, kept and
    text_sha256. A null text equals an empty one. A null key is smaller than
    any other. Rows that repeat both key and text are returned once and all
    counted in group_size. An empty table gives an empty result; other columns
    are not read.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(F.col(key).alias("id"), raw.alias("raw")).select(
        "id", "raw", F.struct("id", F.xxhash64("raw").alias("mark")).alias("key"))
    rows = (texts.select("key", F.sha2("raw", 256).alias("text_sha256"))
            .groupBy("key", "text_sha256").agg(F.count("*").alias("copies")))
    named = stored(rows.join(name_documents(texts.select("key", "raw"), block_bytes), "key"), "document-names")
    groups = named.groupBy("level", "name").agg(F.max("key.id").alias("keep_id"),
                                                F.sum("copies").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        F.col("key.id").alias(key), "keep_id", "group_size", F.col("key.id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their group of equal texts."""
    return exact_duplicates(table(spark, root, "documents"))

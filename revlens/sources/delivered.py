"""Lines of JSON files as delivered: which are good, and the records they hold.

Delivered lines have the columns line_id (their order), file, kind (business,
user or review), delivered_at and line. A line is good when it is exactly one
JSON object whose id is a non-empty text. All others are malformed, even if
an id can be read from them; an object that names a field twice is too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.keyed import latest_by_key
from revlens.sources.raw import BIZ_RAW, MEMBER_RAW, REVIEW_RAW

DELIVERY_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])
EXPORTED_SINCE = "yelping_since"
KINDS = {"business": ("business_id", BIZ_RAW), "user": ("user_id", MEMBER_RAW), "review": ("review_id", REVIEW_RAW)}


def with_ids(lines: DataFrame) -> DataFrame:
    """Add ``id``, the id in a good line; it is null for a malformed one.

    A JSON parser stops after the first whole value, so the line is parsed
    inside an array and inside an object. Whatever follows the first object
    spoils at least one of the two.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]")))
    within = F.from_json(F.concat(F.lit('{"line":'), "line", F.lit(',"end":true}')), "end boolean")
    found = F.lit(None).cast("string")
    for kind, (key, _) in KINDS.items():
        value = F.try_variant_get("_alone", f"$[0].{key}", "variant")
        text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get("_alone", f"$[0].{key}", "string"))
        found = F.when(F.col("kind") == kind, text).otherwise(found)
    good = F.col("_end") & F.try_variant_get("_alone", "$[1]", "variant").isNull() & (F.col("_id") != "")
    return (lines.withColumns({"_alone": alone, "_end": within["end"]}).withColumn("_id", found)
            .withColumn("id", F.when(good, F.col("_id"))).drop("_alone", "_end", "_id"))


def records(good: DataFrame, kind: str) -> DataFrame:
    """The records in good lines of one kind, with the columns of its landing table and ``line_id``.

    Unknown fields are ignored and absent ones null; ``ingested_at`` is the delivery time.
    User profiles may name the join date as the review site's exports do.
    """
    fields = [f for f in KINDS[kind][1].fields if f.name != "ingested_at"]
    exported = [T.StructField(EXPORTED_SINCE, T.StringType())] if kind == "user" else []
    since = {"member_since": F.coalesce("r.member_since", f"r.{EXPORTED_SINCE}")} if exported else {}
    return (good.where(F.col("kind") == kind)
            .select(F.from_json("line", T.StructType(fields + exported)).alias("r"), "delivered_at", "line_id")
            .select(*[since.get(f.name, F.col("r")[f.name]).alias(f.name) for f in fields],
                    F.col("delivered_at").alias("ingested_at"), "line_id"))


def current_records(checked: DataFrame, kind: str) -> DataFrame:
    """The last record of each id, whole, from lines with ids (``with_ids``)."""
    good = checked.where(F.col("id").isNotNull() & (F.col("kind") == kind))
    return records(latest_by_key(good, "id", ["delivered_at", "line_id"]), kind).drop("line_id")


def read_files(spark: SparkSession, business: str, user: str, review: str) -> DataFrame:
    """Delivered lines of JSON files at three locations; a file's modification time is its delivery time.

    ``line_id`` orders lines by file, by position of the block that a task reads, and within that block.
    """
    def lines(kind: str, path: str) -> DataFrame:
        place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("row"))
        return spark.read.text(path).select(
            place.alias("line_id"), F.col("_metadata.file_path").alias("file"), F.lit(kind).alias("kind"),
            F.col("_metadata.file_modification_time").alias("delivered_at"), F.col("value").alias("line"))

    return lines("business", business).unionByName(lines("user", user)).unionByName(lines("review", review))


def file_report(lines: DataFrame) -> DataFrame:
    """Per file and kind: lines that are malformed, new, changed or repeated.

    A good line is compared with the one before it for the same id, over all
    files in order of delivery. Malformed lines have no id to compare, so they
    are counted apart and no task gathers them.
    """
    checked = with_ids(lines)
    before = F.lag("line").over(Window.partitionBy("kind", "id").orderBy("delivered_at", "line_id"))
    fate = F.when(before.isNull(), "new").when(before == F.col("line"), "repeated").otherwise("changed")
    good = checked.where("id is not null").select("file", "kind", fate.alias("fate"))
    bad = checked.where("id is null").select("file", "kind", F.lit("malformed").alias("fate"))
    return good.unionByName(bad).groupBy("file", "kind").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("fate") == f).alias(f"n_{f}") for f in ("malformed", "new", "changed", "repeated")])

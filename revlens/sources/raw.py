"""Raw landing tables: fixed schemas and readers.

Every input is read with a declared schema, never inferred, so undeclared
fields are ignored and column pruning reaches the file scan. Landing tables
are Parquet by default; the CSV and text readers cover the same inputs in the
formats they are delivered in, and ``sources.delivered`` the JSON lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BIZ_RAW = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("attributes", T.StructType([
        T.StructField("RestaurantsPriceRange2", T.StringType())])),
    T.StructField("categories", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MEMBER_RAW = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REVIEW_RAW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

COUNTY_INCOME_RAW = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(8)])

ZIP_COUNTY_RAW = T.StructType([
    T.StructField("zip_code", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("county", T.StringType()),
])

LINES = T.StructType([T.StructField("line", T.StringType())])

SCHEMAS = {
    "biz_raw": BIZ_RAW,
    "member_raw": MEMBER_RAW,
    "review_raw": REVIEW_RAW,
    "county_income_raw": COUNTY_INCOME_RAW,
    "zip_county_raw": ZIP_COUNTY_RAW,
    "label_lines": LINES,
    "content_lines": LINES,
    "lemma_lines": LINES,
}


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landing table ``name`` stored as ``{root}/{name}.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_headerless_csv(spark: SparkSession, path: str, n_columns: int = 8) -> DataFrame:
    """CSV without a header: all columns are strings named _c0, _c1, ..."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n_columns)])
    return spark.read.schema(schema).csv(path, header=False)


def scan_header_csv(spark: SparkSession, path: str, schema: T.StructType = ZIP_COUNTY_RAW) -> DataFrame:
    """CSV with a header row: all columns are strings, matched by position to ``schema``."""
    return spark.read.schema(schema).csv(path, header=True)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text file as one ``line`` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


class Landing:
    """The landing tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_landing(self.spark, self.root, name)
        raise AttributeError(name)

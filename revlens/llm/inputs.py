"""Reading the input tables of the training-data operators, and keeping their intermediate ones."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Folders that ``stored`` has written in this process.
WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under ``root``: a Parquet file or folder named after it."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage, so later steps restart from files that every executor
    sees, and keeps a result that several steps use from being computed twice.
    """
    from revlens.session import fresh_dir

    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    WRITTEN[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, when all that was made from them is stored too."""
    for df in tables:
        spark = df.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(WRITTEN.pop(df))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

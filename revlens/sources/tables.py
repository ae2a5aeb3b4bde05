"""Stored tables: whole ones that a rerun replaces, and ones that grow batch by batch.

Both are plain folders in any format that Spark reads and writes. A growing
table has one sub-folder for each batch, named by the caller. Writing a batch
again replaces its folder, so a replayed stream batch or a repeated job step
leaves the same table. Readers see the latest row of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.keyed import latest_by_key
from revlens.session import fresh_dir

NULL_KEY = "keyed table rejects a null key"


def quarantined(rejects: DataFrame, name: str) -> DataFrame:
    """Write rejected rows to a new quarantine table under the session's work folder and read it back."""
    spark = rejects.sparkSession
    path = fresh_dir(spark, name)
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def _write(rows: DataFrame, path: str, key: Sequence[str], fmt: str) -> None:
    """Write a folder, replacing it; a null key fails the write."""
    checked = {k: F.when(F.col(k).isNull(), F.raise_error(F.lit(f"{NULL_KEY}: {k} in {path}"))).otherwise(F.col(k))
               for k in key}
    try:
        rows.withColumns(checked).write.format(fmt).mode("overwrite").save(path)
    except Exception as exc:
        if NULL_KEY in str(exc):
            raise ValueError(f"null key in a write to {path}") from exc
        raise


def save_table(rows: DataFrame, path: str, key: str, fmt: str = "parquet") -> DataFrame:
    """Write ``rows``, one per ``key``, as the whole table at ``path`` and read it back."""
    _write(rows, path, [key], fmt)
    return rows.sparkSession.read.schema(rows.schema).format(fmt).load(path)


class BatchTable:
    """A table with a primary key that grows by batches; see the module docstring.

    ``order`` names the columns that decide which row of a key is current
    (greatest first). ``schema`` fixes the stored columns and types.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | Sequence[str], schema: T.StructType,
                 order: Sequence[str], fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.schema = schema
        self.order = list(order)
        self.fmt = fmt

    def write(self, rows: DataFrame, batch: str) -> None:
        """Write ``rows`` as the batch of that name, keeping the latest row of each key."""
        latest = latest_by_key(rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]),
                               self.key, self.order, tie_break=[f.name for f in self.schema.fields
                                                                if f.name not in self.key and f.name not in self.order])
        _write(latest, f"{self.path}/batch={batch}", self.key, self.fmt)

    def rows(self) -> DataFrame:
        """All rows of all batches, with a column ``batch``. A table never written reads as empty."""
        stored = T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())])
        try:
            return self.spark.read.schema(stored).format(self.fmt).load(self.path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], stored)

    def read(self) -> DataFrame:
        """Current rows: the latest of each key."""
        return latest_by_key(self.rows().drop("batch"), self.key, self.order)

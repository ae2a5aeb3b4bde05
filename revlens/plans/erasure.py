"""Erasing users who ask for it from stored tables, and keeping them out of later runs.

``store`` keeps deliveries and the user and review tables curated from them in
one folder; ``erase_users`` rewrites all four without the chosen users and
their reviews. The ids of what was erased stay in a list beside the tables, by
which ``store`` leaves them out when deliveries are read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.plans import curation
from revlens.sources.raw import MEMBER_RAW, REVIEW_RAW

# Stored tables with the column by which rows are erased.
TABLES = {"member_raw": (MEMBER_RAW, "user_id"), "review_raw": (REVIEW_RAW, "review_id"),
          "user": (curation.USER, "user_id"), "review": (curation.REVIEW, "review_id")}
ERASED = T.StructType([T.StructField("key", T.StringType()), T.StructField("id", T.StringType())])
REPLACING = T.StructType([T.StructField("table_name", T.StringType())])


class ErasableStore:
    """Deliveries and curated tables in one folder, from which users can be erased."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return self._read(name, TABLES[name][0])

    def store(self, member_raw: DataFrame, review_raw: DataFrame, business: DataFrame, income: DataFrame) -> None:
        """Replace the stored deliveries and curated tables, leaving out whoever was erased before.

        A new review by an erased user is left out too, with every delivery of it.
        """
        self._note_reviews(review_raw)
        self._write(self._without(member_raw, "user_id"), "member_raw")
        self._write(self._without(review_raw, "review_id"), "review_raw")
        self._write(curation.curate_users(self.table("member_raw")), "user")
        self._write(curation.curate_reviews(self.table("review_raw"), business, income), "review")

    def erase_users(self, user_ids: DataFrame) -> DataFrame:
        """Erase users, given by ``user_id``, and every review that any delivery gives to one of them.

        Returns each table's rows before and after. No copy of the erased rows
        is left. The list of ids is written first, so an erasure that stopped
        half-way is completed by the next one.
        """
        self._note(user_ids.where("user_id is not null").select(F.lit("user_id").alias("key"), F.col("user_id").alias("id")))
        self._finish_replacing()
        self._note_reviews(self.table("review_raw"))
        counts = []
        for name, (_, key) in TABLES.items():
            before, after = self.table(name).count(), self._without(self.table(name), key).count()
            if after < before:
                self._write(self._without(self.table(name), key), f"spare/{name}")
                self._write(self.spark.createDataFrame([(name,)], REPLACING).coalesce(1), "replacing")
                self._finish_replacing()
            counts.append((name, before, before - after, after))
        return self.spark.createDataFrame(counts, "table_name string, n_before bigint, n_erased bigint, n_after bigint")

    def _finish_replacing(self) -> None:
        """Put a complete spare copy in place of its table, then empty it.

        A table cannot be overwritten while it is read, so what remains of it is written
        to a spare folder first. If the job dies while the table is being
        replaced, the spare copy is still whole and noted in ``replacing``.
        """
        for (name,) in self._read("replacing", REPLACING).collect():
            schema = TABLES[name][0]
            self._write(self._read(f"spare/{name}", schema), name)
            self._write(self.spark.createDataFrame([], REPLACING), "replacing")
            self._write(self.spark.createDataFrame([], schema), f"spare/{name}")

    def _without(self, rows: DataFrame, key: str) -> DataFrame:
        gone = self._read("erased", ERASED).where(F.col("key") == key).select(F.col("id").alias(key))
        return rows.join(gone, key, "left_anti").select(rows.columns)

    def _note_reviews(self, review_raw: DataFrame) -> None:
        users = self._read("erased", ERASED).where("key = 'user_id'").select(F.col("id").alias("user_id"))
        self._note(review_raw.join(users, "user_id", "left_semi").select(F.lit("review_id").alias("key"), F.col("review_id").alias("id")))

    def _note(self, ids: DataFrame) -> None:
        """Add ids to the list of what was erased, each once."""
        new = ids.distinct().join(self._read("erased", ERASED), ["key", "id"], "left_anti")
        new.write.format(self.fmt).mode("append").save(f"{self.folder}/erased")

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.format(self.fmt).mode("overwrite").save(f"{self.folder}/{name}")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        """A stored table; one never written reads as empty."""
        try:
            return self.spark.read.schema(schema).format(self.fmt).load(f"{self.folder}/{name}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

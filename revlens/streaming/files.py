"""Curation of business and review files that both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.plans.delivered import ReviewStore
from revlens.sources.delivered import DELIVERY_LINES
from revlens.streaming.reviews import _run


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered lines landing as Parquet files under ``landing``, oldest files first."""
    return (spark.readStream.schema(DELIVERY_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def curate_files_stream(stream: DataFrame, income: DataFrame, folder: str) -> ReviewStore:
    """Keep the curated review table in ``folder`` right until the landing folder is drained.

    Reviews that come before their restaurant's listing wait for it; they leave
    when the current listing no longer qualifies and return when it does again.
    The stream's progress is kept beside the table, whose steps are its
    micro-batches: a stopped run goes on where it was, and a repeated
    micro-batch replaces its own rows.
    """
    store = ReviewStore(stream.sparkSession, folder)
    _run(stream.writeStream.foreachBatch(lambda batch, step: store.add(batch, income, step))
         .option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint").trigger(availableNow=True).start())
    return store

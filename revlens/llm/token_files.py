"""Token files: documents as coded token ids, in ascending key order.

A file is a Parquet table of segments. A segment holds a run of documents:
their keys, their lengths and their ids, coded in blocks that can be checked
and decoded alone (see ``range_coder``). Segments are numbered in key order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import range_coder
from revlens.llm.inputs import stored, table
from revlens.llm.tokens import encode_texts, slices, tokenizer_file, word_memory
from revlens.session import fresh_dir

CODED = ("n int, frequencies binary, sizes array<int>, checksums array<long>, payload binary")


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id",
                     text: str = "text") -> None:
    """Tokenise whole texts, add ``end_id`` to each, and write them to ``path`` in ascending key order.

    A null or empty text is the end id alone. Null keys come first; rows that
    repeat a key follow each other. Other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        content = f.read()
    kind = docs.schema[key].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_memory(content)
        for batch in batches:
            for part in slices(batch, 1):
                ids, offsets = encode_texts(part.column(1), memory, end_id)
                coded = range_coder.encode(ids)
                yield pa.RecordBatch.from_pylist([{
                    "keys": part.column(0), "lengths": np.diff(offsets), **coded._asdict()}], schema=segment)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    segment = pa.schema([("keys", pa.list_(arrow_type(rows, "key"))), ("lengths", pa.list_(pa.int32())),
                         ("n", pa.int32()), ("frequencies", pa.binary()), ("sizes", pa.list_(pa.int32())),
                         ("checksums", pa.list_(pa.int64())), ("payload", pa.binary())])
    (rows.repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(code, f"keys array<{kind}>, lengths array<int>, {CODED}")
     .withColumn("segment", F.monotonically_increasing_id()).write.parquet(path))


def arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, ids) for each document of a token file.

    ``start`` counts the ids of all documents before it. ``ids`` is binary, four
    little-endian bytes an id. A damaged block raises an error that names it.
    """
    segments = spark.read.parquet(path)
    kind = segments.schema["keys"].dataType.elementType
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)  # one small row for each segment
    starts = stored(segments.select("segment", F.coalesce(F.sum(F.col("n").cast("long")).over(before), F.lit(0)).alias("base")),
                    "segment-starts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = range_coder.decode(range_coder.Coded(*(one[f].as_py() for f in range_coder.Coded._fields)))
                ends = np.cumsum(one["lengths"].values.to_numpy(), dtype=np.int64)
                offsets = np.concatenate([[0], ends])
                packed = pa.Array.from_buffers(pa.binary(), len(ends), [
                    None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [one["keys"].values, pa.array(one["base"].as_py() + offsets[:-1]), packed], names=["key", "start", "ids"])

    # Joined while still coded, so that decoded ids are never shuffled.
    return segments.join(starts, "segment").mapInArrow(read, f"key {kind.simpleString()}, start long, ids binary")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as read back from a newly written token file."""
    path = fresh_dir(spark, "token-file")
    write_token_file(table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_file(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))

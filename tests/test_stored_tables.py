"""Stored tables: replays, restarts and any batching give the same table, in any format; null keys are rejected."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from revlens.sources.tables import BatchTable, save_table

SCHEMA = T.StructType([
    T.StructField("k", T.StringType()),
    T.StructField("v", T.LongType()),
    T.StructField("at", T.TimestampType()),
])


def ts(i):
    return dt.datetime(2020, 1, 1) + dt.timedelta(hours=i)


def rows_of(df):
    return sorted((r.k, r.v, r.at) for r in df.collect())


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_a_replayed_batch_replaces_itself(spark, tmp_path, fmt):
    def table():
        return BatchTable(spark, str(tmp_path / "t"), "k", SCHEMA, ["at"], fmt)

    assert table().read().count() == 0
    first = spark.createDataFrame([("a", 1, ts(1)), ("b", 1, ts(1)), ("a", 0, ts(0))], SCHEMA)
    late = spark.createDataFrame([("a", 2, ts(2)), ("b", 0, ts(0))], SCHEMA)
    table().write(first, "1")
    table().write(late, "2")
    want = [("a", 2, ts(2)), ("b", 1, ts(1))]
    assert rows_of(table().read()) == want
    table().write(late, "2")
    table().write(first, "1")
    assert rows_of(table().read()) == want and table().rows().count() == 4


def test_null_keys_fail_the_write(spark, tmp_path):
    nameless = spark.createDataFrame([(None, 1, ts(1))], SCHEMA)
    with pytest.raises(ValueError):
        save_table(nameless, str(tmp_path / "whole"), "k")
    table = BatchTable(spark, str(tmp_path / "t"), "k", SCHEMA, ["at"])
    with pytest.raises(ValueError):
        table.write(nameless, "1")
    table.write(spark.createDataFrame([("a", 1, ts(1))], SCHEMA), "1")
    assert rows_of(table.read()) == [("a", 1, ts(1))]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 5), st.integers(0, 20)), min_size=1, max_size=12,
                unique_by=lambda r: (r[0], r[2])), st.integers(1, 4))
def test_any_batching_gives_the_same_table(spark, tmp_path_factory, deliveries, n_batches):
    expected = {}
    for k, v, t in sorted(deliveries, key=lambda r: r[2]):
        expected[k] = (k, v, ts(t))
    table = BatchTable(spark, str(tmp_path_factory.mktemp("batches")), "k", SCHEMA, ["at"])
    for i in range(n_batches):
        if part := deliveries[i::n_batches]:
            table.write(spark.createDataFrame([(k, v, ts(t)) for k, v, t in part], SCHEMA), f"{i}")
    assert rows_of(table.read()) == sorted(expected.values())

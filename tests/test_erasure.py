"""Erasing users: what goes, what stays, and an erasure that stops half-way."""

import datetime as dt

import pytest

from revlens.plans import curation
from revlens.plans.erasure import ErasableStore
from revlens.sources.raw import MEMBER_RAW, REVIEW_RAW


def rows(spark, schema, *records):
    """Rows given by some of their columns; the others are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records], schema)


def test_erased_users_leave_every_table_and_stay_away(spark, tmp_path, monkeypatch):
    first, later = dt.datetime(2017, 1, 1), dt.datetime(2017, 2, 1)
    members = [{"user_id": u, "ingested_at": t} for u, t in (("u1", first), ("u1", first), ("u1", later), ("u2", first))]
    # r1 moves from the erased user to another one and to none; r3 has no user.
    reviews = [{"review_id": r, "user_id": u, "business_id": "b", "ingested_at": t} for r, u, t in (
        ("r1", "u1", first), ("r1", "u2", later), ("r1", None, dt.datetime(2017, 3, 1)), ("r2", "u2", first), ("r3", None, first))]
    business = rows(spark, curation.BUSINESS, {"b_id": "b", "postal_code": "z"})
    income = rows(spark, curation.INCOME, {"zip_code": "z"})
    store = ErasableStore(spark, str(tmp_path / "store"), "orc")
    store.store(rows(spark, MEMBER_RAW, *members), rows(spark, REVIEW_RAW, *reviews), business, income)
    asked = spark.createDataFrame([("u1",), ("u9",), (None,), ("u1",)], "user_id string")

    def left():
        return {n: sorted(r[0] for r in store.table(n).select(k).collect())
                for n, k in (("member_raw", "user_id"), ("review_raw", "review_id"), ("user", "user_id"), ("review", "review_id"))}

    # The first attempt dies while it replaces the review deliveries, whose folder it has already emptied.
    write = ErasableStore._write

    def dies(self, table, name):
        if name == "review_raw":
            write(self, table.limit(0), name)
            raise RuntimeError("stopped")
        write(self, table, name)

    monkeypatch.setattr(ErasableStore, "_write", dies)
    with pytest.raises(RuntimeError, match="stopped"):
        store.erase_users(asked)
    monkeypatch.setattr(ErasableStore, "_write", write)
    kept = {"member_raw": ["u2"], "review_raw": ["r2", "r3"], "user": ["u2"], "review": ["r2", "r3"]}
    assert [tuple(r) for r in store.erase_users(asked).collect()] == [
        ("member_raw", 1, 0, 1), ("review_raw", 2, 0, 2), ("user", 2, 1, 1), ("review", 3, 1, 2)]
    assert left() == kept
    stored = spark.read.format("orc").option("recursiveFileLookup", True).schema("user_id string").load(str(tmp_path / "store"))
    assert stored.where("user_id = 'u1'").count() == 0

    # The same deliveries again, with a new review by the erased user.
    again = [*reviews, {"review_id": "r4", "user_id": "u1", "business_id": "b", "ingested_at": later}]
    store.store(rows(spark, MEMBER_RAW, *members), rows(spark, REVIEW_RAW, *again), business, income)
    assert left() == kept

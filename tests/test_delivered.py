"""Jobs from delivered files: strict lines, curation, change feed and the incremental table against each other."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import data_root, normalised
from revlens.plans import delivered as jobs
from revlens.sources import delivered

GOOD = ['{"review_id":"r","stars":5}', ' {"review_id" : "r", "likes": {"a": [1]}, "stars": "five"} ', '{"stars":null,"review_id":" "}']
# Deliberately malformed lines, made up for the test.
BAD = ["", "  ", "junk", '{"review_id":"r"} trash', '{"review_id":"r"} {"review_id":"s"}', '{"review_id":"r"},{"review_id":"s"}',
       '{"review_id":"r"}]', '{"review_id":"r"}}', '{"review_id":"r"},"end":true}', '{"review_id":""}', '{"review_id":5}',
       '{"review_id":null}', '{"review_id":["r"]}', '[{"review_id":"r"}]', '"r"', "{'review_id':'r'}", '{"review_id":"r","text":"cut o',
       '{"business_id":"r"}', '{"a":{"review_id":"r"}}', '{"review_id":"r","stars":01}']
START = dt.datetime(2017, 1, 1)


def delivery_lines(spark, rows):
    """Lines of (month, kind, line), in order."""
    return spark.createDataFrame([(i, f"{m}/{kind}.json", kind, START + dt.timedelta(days=30 * m), line)
                                  for i, (m, kind, line) in enumerate(rows)], delivered.DELIVERY_LINES)


def test_a_good_line_is_exactly_one_object_with_an_id(spark):
    lines = delivery_lines(spark, [(0, "review", x) for x in GOOD + BAD])
    found = {r["line_id"]: r["id"] for r in delivered.with_ids(lines).collect()}
    assert [found[i] for i in range(len(found))] == ["r", "r", " "] + [None] * len(BAD)


def test_file_report_compares_lines_with_those_before(spark):
    a, b = '{"review_id":"r","stars":1}', '{"review_id":"r", "stars":1}'
    lines = delivery_lines(spark, [(0, "review", a), (0, "review", a), (0, "user", '{"user_id":"r"}'), (1, "review", b),
                                   (1, "review", "x"), (2, "review", b), (2, "review", a), (3, "business", "")])
    found = {r["file"]: tuple(r)[2:] for r in delivered.file_report(lines).collect()}
    assert found == {"0/review.json": (2, 0, 1, 0, 1), "0/user.json": (1, 0, 1, 0, 0), "1/review.json": (2, 1, 0, 1, 0),
                     "2/review.json": (2, 0, 0, 1, 1), "3/business.json": (1, 1, 0, 0, 0)}


def listing(key, zip_code="89101", is_open=1):
    return json.dumps({"business_id": key, "state": "NV", "postal_code": zip_code, "is_open": is_open, "categories": ["Restaurants"]})


def review(key, business, text="t"):
    return json.dumps({"review_id": key, "business_id": business, "text": text, "stars": 4, "date": "2017-01-01"})


STORY = [  # a review before its listing, a restaurant that closes and reopens, one that moves, a review that changes restaurant
    (0, "review", review("r1", "b1")), (0, "review", review("r2", "b2")), (1, "business", listing("b1")),
    (1, "business", listing("b2", is_open=0)), (2, "business", listing("b1", is_open=0)), (2, "business", listing("b2")),
    (2, "review", review("r3", "b1")), (3, "business", listing("b1")), (3, "review", "junk"), (3, "review", review("r2", "b2")),
    (4, "business", listing("b1", "89102")), (4, "review", review("r2", "b2", "old")), (4, "review", review("r2", "b9")),
    (5, "review", review("r2", "b1", "new")), (6, "business", listing("b1", "00000")), (6, "review", review("r4", "b1")),
    (7, "business", listing("b1", "89102"))]


def test_feed_and_steps_equal_the_table_after_every_delivery(spark, tmp_path):
    lines = delivery_lines(spark, STORY)
    income = spark.createDataFrame([(z, "nv", "clark", 1) for z in ("89101", "89102")], "zip_code string, state string, county string, avg_income int")
    feed = jobs.change_feed(lines, income).collect()
    store, table = jobs.ReviewStore(spark, str(tmp_path / "store")), {}
    for month in range(8):
        at = START + dt.timedelta(days=30 * month)
        tables = jobs.curate_lines(lines.where(F.col("delivered_at") <= at), income, str(tmp_path / f"{month}"), fmt="orc")
        want = sorted(tuple(r) for r in tables["review"].collect())
        for r in (r for r in feed if r["changed_at"] == at):
            assert r["change"] == ("added" if r["review_id"] not in table else "removed" if r["business_id"] is None else "updated")
            table.pop(r["review_id"], None)
            if r["change"] != "removed":
                table[r["review_id"]] = (r["review_id"], *r[3:])
        assert sorted(table.values()) == want
        for _ in range(1 + (month == 4)):  # a repeated step changes nothing
            store.add(lines.where(F.col("delivered_at") == at), income, month)
        assert sorted(tuple(r) for r in store.read().collect()) == want
    assert {r["change"] for r in feed} == {"added", "updated", "removed"} and len(table) == 4
    assert [tuple(r) for r in tables["malformed_counts"].collect()] == [("3/review.json", "review", 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_leads_to_the_curated_table(spark, scale):
    root = data_root(scale)
    table = {}
    for r in sorted(jobs.curated_change_feed_at(spark, root).collect(), key=lambda r: r["changed_at"]):
        table.pop(r["review_id"], None)
        if r["change"] != "removed":
            table[r["review_id"]] = (r["review_id"], *r[3:])
    assert table and normalised(table.values()) == normalised(jobs.curate_delivered_files_at(spark, root).collect())


def test_scored_files_keep_every_curated_review(spark, tmp_path):
    root = data_root("sf0.01")
    scored = jobs.score_delivered_files_at(spark, root, str(tmp_path / "all"))
    assert {r["prediction"] for r in scored.collect()} <= {0.0, 1.0}
    stored = spark.read.parquet(str(tmp_path / "all" / "tables" / "review"))
    keys = ["review_id", "business_id", "zip_code", "user_id", "r_stars", "r_date"]
    assert normalised(scored.select(keys).collect()) == normalised(stored.select(keys).collect())

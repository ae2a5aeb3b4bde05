"""Streaming jobs over hand-built delivery files, including a stop and a restart."""

import datetime as dt

from revlens.plans import curation
from revlens.sources.raw import BIZ_RAW, COUNTY_INCOME_RAW, MEMBER_RAW, REVIEW_RAW, ZIP_COUNTY_RAW


def t(day, hour=0):
    return dt.datetime(2018, 1, day, hour)


# Deliveries made up for the test: edits, a business change, an older version arriving late, a repeat,
# bad dates, and a review of an unknown business.
FIRST = [
    ("r1", "b1", "u1", 5.0, "2017-12-01 10:00:00", "great", t(1)),
    ("r2", "b1", "u2", 3.0, "2017-12-02", "ok", t(1)),
    ("r3", "b2", "u1", 4.0, "n/a", "fine", t(1)),
    ("r4", "zz", "u3", 2.0, "2017-12-03", "meh", t(2)),
]
SECOND = [
    ("r1", "b1", "u1", 4.0, "2017-12-01 10:00:00", "good, edited", t(5)),
    ("r2", "b2", "u2", 3.0, "2017-12-09", "moved", t(6)),
    ("r5", "b1", "u4", 1.0, "2017-12-05", "bad", t(6)),
    ("r5", "b1", "u4", 1.0, "2017-12-05", "bad", t(6)),
]
THIRD = [
    # An older version of r1 delivered late must not win.
    ("r1", "b1", "u1", 2.0, "2017-12-01 10:00:00", "stale", t(3)),
    ("r6", "b2", "u5", 5.0, "2016-02-30", "odd date", t(7)),
]


def setup(spark):
    biz = spark.createDataFrame([
        ("b1", "A", "X", "NV", "89101", 36.1, -115.1, 4.0, 3, 1, None, "Restaurants", t(1)),
        ("b2", "B", "X", "NV", "89101", 36.1, -115.1, 3.0, 3, 1, None, "Restaurants", t(1)),
    ], BIZ_RAW)
    income = spark.createDataFrame([("a", "1", "Clark County, Nevada", "", "", "", "", "52000")], COUNTY_INCOME_RAW)
    zips = spark.createDataFrame([("89101", "", "", "", "NV", "Clark")], ZIP_COUNTY_RAW)
    return curation.curate_business(biz), curation.curate_income(income, zips)


def land(spark, folder, rows):
    spark.createDataFrame(rows, REVIEW_RAW).coalesce(1).write.mode("append").parquet(folder)


def test_a_closed_restaurant_leaves_the_curated_tables(spark, tmp_path):
    open_now = ("b1", "A", "X", "NV", "89101", 36.1, -115.1, 4.0, 3, 1, None, "Restaurants", t(1))
    other = ("b2", "B", *open_now[2:])
    closed = (*open_now[:9], 0, None, "Restaurants", t(9))
    users = spark.createDataFrame([], MEMBER_RAW)
    income = spark.createDataFrame([("a", "1", "Clark County, Nevada", "", "", "", "", "52000")], COUNTY_INCOME_RAW)
    zips = spark.createDataFrame([("89101", "", "", "", "NV", "Clark")], ZIP_COUNTY_RAW)
    counts = []
    for listings in ([open_now, other], [open_now, other, closed]):
        found = curation.run_curation(spark, spark.createDataFrame(listings, BIZ_RAW), users,
                                      spark.createDataFrame(FIRST, REVIEW_RAW), income, zips, str(tmp_path / "out"))
        counts.append({r.table_name: r.n_rows for r in found.collect()})
    assert [(c["business"], c["review"]) for c in counts] == [(2, 3), (1, 1)]

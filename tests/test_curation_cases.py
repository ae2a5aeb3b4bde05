"""Curation rules on small hand-built rows, including the awkward ones."""

import datetime as dt

from pyspark.sql import Row

from revlens.plans import curation
from revlens.sources.raw import BIZ_RAW, COUNTY_INCOME_RAW, MEMBER_RAW, REVIEW_RAW, ZIP_COUNTY_RAW

T0 = dt.datetime(2018, 1, 1)
T1 = dt.datetime(2018, 6, 1)


def biz(bid, state="PA", is_open=1, categories="Restaurants, Pizza", price="2", ingested=T0, postal="15001",
        stars=4.0):
    attrs = None if price is ... else Row(RestaurantsPriceRange2=price)
    return (bid, f"name {bid}", "City", state, postal, 40.0, -80.0, stars, 10, is_open, attrs, categories, ingested)


def test_business_filter_and_price(spark):
    # Listings made up for the test, including deliberately malformed fields.
    rows = [
        biz("kept"),
        biz("closed", is_open=0),
        biz("other_state", state="CA"),
        biz("lower_state", state="pa"),
        biz("lower_category", state="NV", categories="restaurants"),
        biz("null_category", state="NV", categories=None),
        biz("supplies", state="OH", categories="Restaurant Supplies", price=...),
        biz("json_array", state="AZ", categories='["Restaurants","Bars"]', price="3"),
        biz("price_none", state="WI", price="None"),
        biz("price_space", state="WI", price="2 "),
        biz("price_null", state="WI", price=None),
        biz("null_open", is_open=None),
        # Passed before, fails in its latest delivery: dropped.
        biz("reopened_then_closed", ingested=T0),
        biz("reopened_then_closed", is_open=0, ingested=T1),
        # Failed before, passes now: kept with the latest values.
        biz("moved_in", state="CA", ingested=T0, stars=1.0),
        biz("moved_in", state="NV", ingested=T1, stars=4.5),
        # Exact repeat.
        biz("kept"),
    ]
    out = {r.b_id: r for r in curation.curate_business(spark.createDataFrame(rows, BIZ_RAW)).collect()}
    assert set(out) == {"kept", "supplies", "json_array", "price_none", "price_space", "price_null", "moved_in"}
    assert out["kept"].pricerange == 2
    assert out["supplies"].pricerange == 0
    assert out["json_array"].pricerange == 3
    assert out["price_none"].pricerange == 0
    assert out["price_space"].pricerange == 2
    assert out["price_null"].pricerange == 0
    assert out["moved_in"].state == "NV" and out["moved_in"].b_stars == 4.5


def income_rows():
    # Income sheet rows made up for the test, header lines and bad numbers included.
    return [
        ("GEO.id", "x", "GEO.display-label", "", "", "", "", "HH.median"),
        ("Id", "x", "Geography", "", "", "", "", "median"),
        ("NATION", None, "United States", "", "", "", "", "55000"),
        ("a", "1", "Clark County, Nevada", "", "", "", "", "52000"),
        ("b", "2", "Green County, Wisconsin", "", "", "", "", "57000"),
        ("c", "3", "Green Lake County, Wisconsin", "", "", "", "", "48000"),
        ("d", "4", "Wake County, North Carolina", "", "", "", "", "(X)"),
        ("e", "5", "Kern County, California", "", "", "", "", "49000"),
        ("f", "6", "Adams County,  ohio ", "", "", "", "", "250,000+"),
        ("g", "7", None, "", "", "", "", "1"),
    ]


def zip_rows():
    return [
        ("89101", "", "", "", "NV", "Clark"),
        ("53566", "", "", "", "WI", "Green"),
        ("54941", "", "", "", "wi", "Green Lake"),
        ("27601", "", "", "", "NC", "Wake"),
        ("93301", "", "", "", "CA", "Kern"),
        ("44101", "", "", "", "OH", None),
        ("45101", "", "", "", "OH", "adams"),
        ("04101", "", "", "", "PA", "Nowhere"),
    ]


def test_income_full_and_first_word(spark):
    inc = spark.createDataFrame(income_rows(), COUNTY_INCOME_RAW)
    zips = spark.createDataFrame(zip_rows(), ZIP_COUNTY_RAW)
    full = {r.zip_code: r for r in curation.curate_income(inc, zips).collect()}
    assert {z: r.avg_income for z, r in full.items()} == {
        "89101": 52000, "53566": 57000, "54941": 48000, "27601": None, "45101": None}
    assert full["54941"].state == "wi" and full["54941"].county == "green lake"
    first = {r.zip_code: r.avg_income for r in curation.curate_income(inc, zips, county_match="first_word").collect()}
    # 'Green Lake' keys as 'green' on the income side: Green's ZIP sees two incomes and keeps the greater;
    # the multi-word ZIP county never matches.
    assert first == {"89101": 52000, "53566": 57000, "27601": None, "45101": None}


def review(rid, bid, stars=4.0, date="2016-01-05 10:00:00", text="good", user="u1", ingested=T0):
    return (rid, bid, user, stars, date, text, ingested)


def test_reviews_latest_and_parsing(spark):
    # Reviews below are made up for the test; several carry deliberately bad dates and stars.
    business = spark.createDataFrame([biz("b1", postal="89101"), biz("b2", postal="00000")], BIZ_RAW)
    inc = spark.createDataFrame(income_rows(), COUNTY_INCOME_RAW)
    zips = spark.createDataFrame(zip_rows(), ZIP_COUNTY_RAW)
    rows = [
        review("r1", "b1", stars=5.0),
        review("r2", "b1", stars=4.5, date="2016-02-30"),
        review("r3", "b1", stars=None, date="n/a", text=None, user=None),
        review("r4", "b1", date="2016-03-04"),
        review("r5", "b2"),
        review("r6", "nowhere"),
        review("r7", "b1", stars=1.0, text="old", ingested=T0),
        review("r7", "b1", stars=3.0, text="edited", ingested=T1),
        review("r8", "b1", ingested=T1),
        review("r8", "b2", ingested=T0),
        review("r9", "b1", ingested=T0),
        review("r9", "b2", ingested=T1),
    ]
    raw = spark.createDataFrame(rows, REVIEW_RAW)
    cur_b = curation.curate_business(business)
    cur_i = curation.curate_income(inc, zips)
    out = {r.review_id: r for r in curation.curate_reviews(raw, cur_b, cur_i).collect()}
    assert set(out) == {"r1", "r2", "r3", "r4", "r7", "r8"}
    assert out["r1"].r_stars == 5 and out["r1"].r_date == dt.date(2016, 1, 5) and out["r1"].zip_code == "89101"
    assert out["r2"].r_stars is None and out["r2"].r_date is None
    assert out["r3"].review is None and out["r3"].user_id is None and out["r3"].r_date is None
    assert out["r4"].r_date == dt.date(2016, 3, 4)
    assert out["r7"].review == "edited" and out["r7"].r_stars == 3


def test_versions_are_compared_without_texts_of_other_places(spark, monkeypatch):
    business = curation.curate_business(spark.createDataFrame([biz("b1", postal="89101"), biz("b2", postal="00000")], BIZ_RAW))
    income = curation.curate_income(spark.createDataFrame(income_rows(), COUNTY_INCOME_RAW),
                                    spark.createDataFrame(zip_rows(), ZIP_COUNTY_RAW))
    raw = spark.createDataFrame([review("r1", "b1", text="ours"), review("r2", "b2", text="theirs"), review("r3", "gone")], REVIEW_RAW)
    compared, latest = [], curation.latest_by_key
    monkeypatch.setattr(curation, "latest_by_key", lambda rows, *a, **k: compared.append(rows) or latest(rows, *a, **k))
    assert [r.review for r in curation.curate_reviews(raw, business, income).collect()] == ["ours"]
    assert sorted(tuple(r) for r in compared[-1].select("review_id", "review").collect()) == [("r1", "ours"), ("r2", None), ("r3", None)]


def test_users_latest_profile(spark):
    rows = [
        ("u1", "A", 3, "2014-03-03 21:21:16", 4.0, T0),
        ("u1", "A", 5, "2014-03-03 21:21:16", 4.1, T1),
        ("u2", None, 1, "unknown", None, T0),
        ("u3", "C", 2, "2015-07-01", 3.5, T0),
        ("u3", "C", 2, "2015-07-01", 3.5, T0),
    ]
    out = {r.user_id: r for r in curation.curate_users(spark.createDataFrame(rows, MEMBER_RAW)).collect()}
    assert len(out) == 3
    assert out["u1"].review_count == 5 and out["u1"].member_since == dt.date(2014, 3, 3)
    assert out["u2"].member_since is None and out["u2"].average_stars is None
    assert out["u3"].member_since == dt.date(2015, 7, 1)


def test_shape_and_incremental_merge_match_batch(spark, tmp_path):
    business = curation.curate_business(spark.createDataFrame([biz("b1", postal="89101"), biz("b2")], BIZ_RAW))
    income = curation.curate_income(spark.createDataFrame(income_rows(), COUNTY_INCOME_RAW),
                                    spark.createDataFrame(zip_rows(), ZIP_COUNTY_RAW))
    rows = [review("r1", "b1", ingested=T0), review("r1", "b2", ingested=T1),
            review("r2", "b2", ingested=T0), review("r2", "b1", ingested=T1),
            review("r3", "b1", text="first", ingested=T1), review("r3", "b1", text="second", ingested=T0)]
    raw = spark.createDataFrame(rows, REVIEW_RAW)
    table = curation.review_table(spark, str(tmp_path / "out"))
    cut = dt.datetime(2018, 3, 1)
    for until in (cut, cut, None, None):
        curation.curate_reviews_incremental(spark, raw, business, income, table, until=until)
    merged = sorted(curation.read_reviews(table).collect())
    batch = sorted(curation.curate_reviews(raw, business, income).collect())
    assert merged == batch
    assert {r.review_id for r in merged} == {"r2", "r3"}
    assert [r.review for r in merged if r.review_id == "r3"] == ["first"]


def test_failing_delivery_removes_a_stored_review(spark, tmp_path):
    business = curation.curate_business(spark.createDataFrame([biz("b1", postal="89101"), biz("b2")], BIZ_RAW))
    income = curation.curate_income(spark.createDataFrame(income_rows(), COUNTY_INCOME_RAW),
                                    spark.createDataFrame(zip_rows(), ZIP_COUNTY_RAW))
    table = curation.review_table(spark, str(tmp_path / "out"))
    first = spark.createDataFrame([review("r1", "b1", ingested=T0), review("r2", "b2", ingested=T0)], REVIEW_RAW)
    targets = curation.review_targets(business, income)
    table.write(curation.reviews_to_store(first, targets), "1")
    # Of the failing review only key and time are stored.
    assert {r.review_id: r.review is None for r in table.read().collect()} == {"r1": False, "r2": True}
    later = spark.createDataFrame([review("r1", "b2", ingested=T1), review("r3", "b2", ingested=T1)], REVIEW_RAW)
    table.write(curation.reviews_to_store(later, targets), "2")
    assert curation.read_reviews(table).count() == 0


def test_runs_without_an_end_pick_up_later_deliveries(spark, tmp_path):
    business = curation.curate_business(spark.createDataFrame([biz("b1", postal="89101")], BIZ_RAW))
    income = curation.curate_income(spark.createDataFrame(income_rows(), COUNTY_INCOME_RAW),
                                    spark.createDataFrame(zip_rows(), ZIP_COUNTY_RAW))
    rows = [review("r1", "b1", ingested=T0), review("r2", "b1", ingested=T0), review("r3", "b1", ingested=T1)]
    for n in (1, 2, 3, 3):  # r2 arrives at the very time up to which the first run read
        curation.curate_reviews_incremental(spark, spark.createDataFrame(rows[:n], REVIEW_RAW), business, income,
                                            curation.review_table(spark, str(tmp_path / "out")))
        found = curation.read_reviews(curation.review_table(spark, str(tmp_path / "out"))).collect()
        assert sorted(r.review_id for r in found) == [f"r{i + 1}" for i in range(n)]

"""Raw inputs written as JSON lines, CSV and text files read back through the fixed-schema readers."""

import datetime as dt
import json

from revlens.plans import curation
from revlens.plans.delivered import curate_files
from revlens.sources import delivered, lines, raw


def test_json_csv_and_text_readers(spark, tmp_path):
    biz = tmp_path / "business.json"
    records = [
        {"business_id": "b1", "name": "Café", "city": "X", "state": "AZ", "postal_code": "85001", "latitude": 33.4,
         "longitude": -112.0, "stars": 4.5, "review_count": 3, "is_open": 1,
         "attributes": {"RestaurantsPriceRange2": 3}, "categories": '["Restaurants","Bars"]',
         "ingested_at": "2018-01-01T00:00:00Z", "ignored_field": [1, 2]},
        {"business_id": "b2", "state": "AZ", "is_open": 1, "categories": "Restaurants", "attributes": None,
         "ingested_at": "2018-01-01T00:00:00Z"},
    ]
    # Records made up for the test; the last line is deliberately corrupt JSON.
    biz.write_text("\n".join(json.dumps(r) for r in records) + "\n{not json\n")
    checked = delivered.with_ids(delivered.read_files(spark, str(biz), str(biz), str(biz)))
    out = {r.b_id: r for r in curation.curate_business(delivered.current_records(checked, "business")).collect()}
    assert out["b1"].pricerange == 3 and out["b1"].name == "Café"
    assert out["b2"].pricerange == 0
    assert checked.where("kind = 'business' and id is null").count() == 1

    inc = tmp_path / "income.csv"
    inc.write_text('GEO.id,x,GEO.display-label,a,b,c,d,HH.median\n'
                   'a,1,"Clark County, Nevada",1,2,3,4,52000\n')
    zips = tmp_path / "zips.csv"
    zips.write_text("zip_code,latitude,longitude,city,state,county\n89101,36.1,-115.1,Las Vegas,NV,Clark\n")
    income = curation.curate_income(raw.scan_headerless_csv(spark, str(inc)), raw.scan_header_csv(spark, str(zips)))
    assert [tuple(r) for r in income.collect()] == [("89101", "nv", "clark", 52000)]

    labels = tmp_path / "metadata"
    labels.write_text("7 1 5.0 -1 2014-01-05\njunk\n")
    parsed = lines.parse_label_lines(raw.scan_text_lines(spark, str(labels))).collect()
    assert [tuple(r) for r in parsed] == [(7, 1, 5.0, -1, dt.date(2014, 1, 5))]


def test_curation_from_delivered_files(spark, tmp_path):
    biz = tmp_path / "business.json"
    biz.write_text(json.dumps({"business_id": "b1", "city": "X", "state": "NV", "postal_code": "89101",
                               "stars": 4.0, "is_open": 1, "categories": "Restaurants",
                               "ingested_at": "2018-01-01T00:00:00Z"}) + "\n")
    user = tmp_path / "user.json"
    user.write_text(json.dumps({"user_id": "u1", "review_count": 2, "yelping_since": "2015-01-01",
                                "average_stars": 4.5}) + "\n")
    rev = tmp_path / "review.json"
    rev.write_text(json.dumps({"review_id": "r1", "business_id": "b1", "user_id": "u1", "stars": 5,
                               "date": "2016-01-05", "text": "fine"}) + "\n")
    for file in (biz, user, rev):  # a line cut off in delivery, made up for the test
        file.write_text(file.read_text() + '{"user_id\n')
    inc = tmp_path / "income.csv"
    inc.write_text('a,1,"Clark County, Nevada",1,2,3,4,52000\n')
    zips = tmp_path / "zips.csv"
    zips.write_text("zip_code,latitude,longitude,city,state,county\n89101,36.1,-115.1,Las Vegas,NV,Clark\n")
    out = str(tmp_path / "curated")
    for _ in range(2):  # running again changes nothing
        found = curate_files(spark, str(biz), str(user), str(rev), str(inc), str(zips), out, fmt="json")
        assert {name: df.count() for name, df in found.items()} == {
            "business": 1, "user": 1, "review": 1, "income": 1, "malformed": 3, "malformed_counts": 3}
    assert [(u.user_id, u.member_since) for u in found["user"].collect()] == [("u1", dt.date(2015, 1, 1))]
    assert [(r.review_id, r.r_stars) for r in found["review"].collect()] == [("r1", 5)]


def test_command_line_runs_an_analysis(spark, tmp_path, capsys):
    from compare import data_root
    from revlens.__main__ import analyses, main

    assert {"curate_reviews", "top_terms_all", "score_reviews"} <= set(analyses())
    out = str(tmp_path / "rejects")
    assert main(["run", "business_drop_reasons", data_root("sf0.01"), out]) == 0
    counts = {r.reason: r.n_businesses for r in spark.read.parquet(out).collect()}
    assert counts["kept"] == 61


def test_command_line_trains_and_scores(spark, tmp_path):
    from compare import data_root
    from revlens.__main__ import main
    from revlens.plans import deception

    root = data_root("sf0.01")
    model = str(tmp_path / "model")
    out = str(tmp_path / "scored")
    assert main(["train", root, model]) == 0
    assert main(["score", root, model, out]) == 0
    scored = deception.read_export(spark, out)
    assert scored.count() == 1801
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} <= {0.0, 1.0}


def test_command_line_trains_from_text_files(spark, tmp_path):
    from compare import data_root
    from revlens.__main__ import main
    from revlens.plans import deception

    root = data_root("sf0.01")
    for name in ("label_lines", "content_lines"):
        spark.read.parquet(f"{root}/{name}.parquet").select("line").write.text(str(tmp_path / name))
    model = str(tmp_path / "model")
    assert main(["train-files", str(tmp_path / "label_lines"), str(tmp_path / "content_lines"), model]) == 0
    assert deception.load_model(model).stages

"""Restaurant pages: nested lists, empty ones, and odd names through the written text."""

import datetime as dt

from revlens.plans import curation, deception, pages


def test_pages_survive_being_written(spark, tmp_path):
    name = 'Café "Ö",\r\n \\ 漢 '
    business = spark.createDataFrame([("b1", name, "c", "NV", 1, None, "1", 0.0, 0.0, 2, 3.5), ("b2", None, None, "NV", 1, "x", "1", 0.0, 0.0, 0, None)],
                                     curation.BUSINESS)
    rows = [("r1", "b1", "1", "u", "good soups", 5, dt.date(2017, 1, 1), 0.0), ("r2", "b1", "1", "u", "good", 1, dt.date(2016, 1, 1), 1.0),
            ("r3", "b1", "1", None, None, None, dt.date(2016, 5, 1), 1.0), ("r4", "b1", "1", None, "Soup", 4, None, 1.0)]
    scored = spark.createDataFrame(rows, deception.SCORED_SCHEMA)
    lemmas = spark.createDataFrame([("soups", "soup")], "form string, lemma string")
    for _ in range(2):  # writing again replaces the first output
        made = pages.write_pages(pages.restaurant_pages(business, scored, lemmas), str(tmp_path / "pages"))
    one, two = sorted(made.collect())
    assert tuple(two) == ("b2", None, None, "NV", "x", 0, None, 0, 0, 0, [], [], [])
    assert tuple(one[:10]) == ("b1", name, "c", "NV", None, 2, 3.5, 4, 1, 1)
    year = (2016, 2, 1.0, 1, 0, 0, 0, 0)
    assert [tuple(y) for y in one["years"]] == [year, (2017, 1, 5.0, 0, 0, 0, 0, 1)] and [tuple(y) for y in one["genuine_years"]] == [year]
    assert [tuple(t) for t in one["terms"]] == [(1, "good", 2, 1.0), (2, "Soup", 1, 0.5), (3, "soup", 1, 0.5)]

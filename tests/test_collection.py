import datetime as dt
import json

import pytest

from gleaner.operators.charts import toggle_where
from gleaner.plans import collection, pages, registration_history
from gleaner.plans import registrations as rg
from gleaner.plans.fetches import fetches
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_report_against_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"

    def records(body):
        try:
            value = json.loads(body)
        except (TypeError, ValueError):
            return None
        if isinstance(value, dict):
            return 1
        return len(value) if isinstance(value, list) and all(isinstance(v, dict) for v in value) else None

    want = {}

    def add(collector, when, status, found):
        row = want.setdefault((collector, when.date()), [0, 0, 0, 0])
        row[0] += 1
        row[1] += status != 200
        row[2] += status == 200 and found is None
        row[3] += found or 0 if status == 200 else 0

    for r in fetches(spark, data_dir).collect():
        add("api", r.requested_at, r.status, records(r.body))
    cards = {r.page_id: r["count"] for r in pages.startup_card_positions(spark, data_dir).groupBy("page_id").count().collect()}
    listed = pages.listing_pages(spark, data_dir).select("page_id", "fetched_at", "status", "html").collect()
    copies = {r.page_id: sum(o.page_id == r.page_id for o in listed) for r in listed} if folder == "odd" else {}
    for r in listed:
        add("directory", r.fetched_at, r.status, None if r.html is None else cards.get(r.page_id, 0) // copies.get(r.page_id, 1))
    for collector in {c for c, _ in want}:
        days = [d for c, d in want if c == collector]
        for n in range((max(days) - min(days)).days):
            want.setdefault((collector, min(days) + dt.timedelta(n)), [0, 0, 0, 0])
    got = {(r.collector, r.day): list(r)[2:] for r in collection.collection_daily_report(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(registration_history.registration_history(spark, data_dir), data_dir, registration_history.REGISTRATION_HISTORY_SQL)


def test_history_in_any_order_of_loads(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    loaded = rg.registrations(spark, data_dir)
    for part in (loaded.filter("record_id % 3 = 2"), loaded.filter("record_id % 3 < 2"), loaded.filter("record_id % 3 = 1")):
        versions = registration_history.extend_versions(spark, f"{scratch_dir}/versions", part)
    assert spark_rows(registration_history.location_periods(versions)) == spark_rows(registration_history.registration_history(spark, data_dir))


def test_scrape_of_one_location(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    listed = pages.listing_pages(spark, data_dir)
    location = listed.agg({"location": "min"}).first()[0]
    every = pages.startup_card_scrape(spark, data_dir)
    want = every.join(listed.filter(listed.location == location).select("page_id"), "page_id", "left_semi")
    got = pages.startup_card_scrape(spark, data_dir, location=location)
    assert 0 < got.count() < every.count() and spark_rows(got) == spark_rows(want)


def test_toggle_ignores_unknown_conditions(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, 1), ("b", None, 1), ("c", None, None), (None, 1, 0)], "k string, s int, c int")
    assert sorted((r.k or "" for r in toggle_where(df, df.s == 1, df.c == 1, ["k"]).collect())) == ["", "b"]


def test_snapshots_are_compared_in_one_join(spark, data_root, capsys):
    from gleaner.plans.resources import resource_snapshot_diff
    resource_snapshot_diff(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert plan.count("FullOuter") == 1 and plan.count("FileScan") == 2

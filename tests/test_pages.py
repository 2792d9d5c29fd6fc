import hashlib

import pytest

from gleaner.operators.markup import extract_cards, parse_cards
from gleaner.plans import pages as pg
from tests.oracle import assert_same

# Made-up page markup for the parser's edge cases.
FIXTURE_PAGE = """
<div class="startup-card featured"><h4 class="startup-name">
  Acme <b>&amp; Co</b> </h4><h4 class="startup-name">Second</h4></div>
<div class="startup-card"><p>No name<br></div>
<div class="startup-cards"><h4 class="startup-name">Wrong class</h4></div>
<div class="startup-card"><div><h4 class="startup-name"> </h4></div></div>
"""


def test_fixture_names():
    assert [c["name"] for c in parse_cards(FIXTURE_PAGE)] == ["Acme & Co", None, ""]


def test_comments_scripts_and_nesting():
    html = """<script>var t = '<div class="startup-card"><h4 class="startup-name">T</h4></div>';</script>
    <!-- <div class="startup-card"><h4 class="startup-name">Hidden</h4></div> -->
    <DIV CLASS="startup-card" data-id="a&amp;b"><H4 class="startup-name">Outer</H4>
      <div class="x startup-card"><h4 class="startup-title">No</h4><span class="startup-location"> SF </span>
        <ul class="tags"><li>one</li><li>two</li></ul></div></div>
    <div class="startup-card"><h4 class="startup-name">Open <p>para</h4></div>"""
    cards = parse_cards(html)
    assert [c["name"] for c in cards] == ["Outer", None, "Open para"]
    assert cards[0]["data_id"] == "a&b" and cards[1]["data_id"] is None
    assert cards[0]["location"] == "SF" and cards[1]["location"] == "SF"
    assert cards[0]["first_tag"] == "one"


def test_extract_cards_distributed(spark):
    df = spark.createDataFrame([(1, FIXTURE_PAGE), (2, None), (3, "<p>no cards</p>")], "page_id bigint, html string")
    rows = sorted((r.page_id, r.card_index, r.name) for r in extract_cards(df).collect())
    assert rows == [(1, 0, "Acme & Co"), (1, 1, None), (1, 2, "")]


def test_scrape_job_reports(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    out = pg.scrape_job(spark, pg.listing_pages(spark, data_dir), scratch_dir)
    pages = pg.listing_pages(spark, data_dir)
    assert out["rejects"].count() == pages.filter("status <> 200").count()
    direct = sorted(tuple(r) for r in pg.page_cards(spark, data_dir).select("page_id", "card_index", "name").collect())
    assert sorted(tuple(r) for r in out["cards"].collect()) == direct
    assert out["n_cards"] == len(direct)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_digest(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(pg.page_content_digest(spark, data_dir), data_dir, pg.PAGE_DIGEST_SQL)
    got = {r.page_id: r.sha256 for r in pg.page_content_digest(spark, data_dir).collect()}
    for r in pg.listing_pages(spark, data_dir).select("page_id", "html").collect():
        want = None if r.html is None else hashlib.sha256(r.html.encode()).hexdigest()
        assert got[r.page_id] == want


def test_unknown_digest_is_an_error(spark, data_root):
    with pytest.raises(ValueError):
        pg.page_content_digest(spark, f"{data_root}/odd", algorithms=("crc32",))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rescrape_changes_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages = pg.listing_pages(spark, data_dir).collect()
    names = {}
    for r in pages:
        if r.status == 200 and r.html is not None:
            names[r.page_id] = {c["name"] for c in parse_cards(r.html) if c["name"] is not None}
    by_url = {}
    for r in pages:
        if r.status == 200:
            by_url.setdefault(r.url, []).append((r.fetched_at, r.page_id))
    want = set()
    for url, fetches in by_url.items():
        fetches.sort()
        for (_, prev), (ts, cur) in zip(fetches, fetches[1:]):
            a, b = names.get(prev, set()), names.get(cur, set())
            want |= {(url, cur, n, "added") for n in b - a}
            want |= {(url, cur, n, "removed") for n in a - b}
    got = {(r.url, r.page_id, r.name, r.change) for r in pg.page_rescrape_changes(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_counts_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages = pg.listing_pages(spark, data_dir).collect()
    latest = {}
    for r in pages:
        if r.status == 200 and (r.url not in latest or (r.fetched_at, r.page_id) > latest[r.url][:2]):
            latest[r.url] = (r.fetched_at, r.page_id, r.html)
    stats = {}
    for url, (_, _, html) in latest.items():
        for c in parse_cards(html or ""):
            if c["name"]:
                s = stats.setdefault(c["name"], [0, set()])
                s[0] += 1
                s[1].add(url)
    want = {(n, s[0], len(s[1]), min(s[1])) for n, s in stats.items()}
    got = {tuple(r) for r in pg.startup_name_counts(spark, data_dir).collect()}
    assert got == want


def test_list_fields_keep_document_order():
    html = '<div class="startup-card"><ul class="tags"><li>b</li><li> a </li><li>b</li></ul></div><div class="startup-card"></div>'
    cards = parse_cards(html, fields={"tags": "ul.tags li[]"}, attrs={}, flags={})
    assert [c["tags"] for c in cards] == [["b", "a", "b"], []]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_counts_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages = pg.listing_pages(spark, data_dir).collect()
    latest = {}
    for r in pages:
        if r.status == 200 and (r.url not in latest or (r.fetched_at, r.page_id) > latest[r.url][:2]):
            latest[r.url] = (r.fetched_at, r.page_id, r.html)
    stats = {}
    for url, (_, _, html) in latest.items():
        for c in parse_cards(html or "", fields={"tags": "ul.tags li[]"}, attrs={}, flags={}):
            for t in set(c["tags"]) - {""}:
                s = stats.setdefault(t, [0, set()])
                s[0] += 1
                s[1].add(url)
    want = {(t, s[0], len(s[1])) for t, s in stats.items()}
    got = {tuple(r) for r in pg.startup_tag_counts(spark, data_dir).collect()}
    assert got == want


def test_repeated_attribute_keeps_last_value():
    cards = parse_cards('<div class="x" class="startup-card" data-id="a" data-id="b"></div>')
    assert [(c["data_id"], c["featured"]) for c in cards] == [("b", False)]

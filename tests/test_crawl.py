"""Walks over catalogue pages and the comparison of shops, on pages made up for the test."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tessera.plans import crawl
from tessera.sources import load

CARD = '<article class="product_pod"><h3><a href="{}" title="{}">x</a></h3><p class="price_color">{}</p></article>'
PAGES = "page_id long, url string, fetched_at timestamp, html string"


def page(no, url, following=None, cards=0, body="", hour=1):
    pager = f'<ul><li class="next"><a href="{following}">next</a></li></ul>' if following else ""
    return (no, url, datetime(2025, 1, 1, hour), body + CARD.format("p", "x", "1") * cards + pager)


def test_a_chain_of_a_thousand_pages_a_loop_and_a_missing_page(spark, scratch_dir):
    rows = [page(i, f"http://a/{i}", f"{i + 1}" if i < 999 else None, cards=i % 2) for i in range(1000)]
    rows += [page(2000 + i, f"http://b/{i}", str(j), cards=1) for i, j in [(0, 1), (1, 2), (2, 3), (3, 1)]]
    rows += [page(3000, "http://c/0", "1"), page(3001, "http://c/1", "lost", cards=2), page(3002, "http://d/0", "0"), page(2999, "http://c/0", None, cards=9, hour=0)]
    pages = spark.createDataFrame(rows, PAGES)
    got = {r.start_url: tuple(r)[1:] for r in crawl.crawl(pages, output=scratch_dir).walks.collect()}
    want = {
        "http://a/0": (1000, 500, "http://a/999", "last_page"),
        "http://b/0": (4, 4, "http://b/3", "loop"),
        "http://c/0": (2, 2, "http://c/1", "not_stored"),
        "http://d/0": (1, 0, "http://d/0", "loop"),
    }
    assert got == want
    assert spark.read.parquet(f"{scratch_dir}/products").groupBy("start_url").count().count() == 3
    chosen = crawl.crawl(pages, ["http://b/2", "http://a/0", "http://none/", "http://b/2"]).walks
    assert {r.start_url: tuple(r)[1:] for r in chosen.collect()} == {
        "http://b/2": (3, 3, "http://b/1", "loop"), "http://a/0": want["http://a/0"], "http://none/": (0, 0, None, "not_stored")
    }


def test_cheapest_shop_of_each_product(spark):
    offers = {
        "http://B.example:80/1": [("p1", "Blue  Lamp", "£5.00"), ("", "Solo", "£1")],
        "http://a.example/1": [("p2", "blue lamp ", "£5"), ("p3", "BLUE LAMP", "£9"), ("p4", "Blue lamp", "€2")],
        "http://c.example/1": [("p5", "Blue lamp", "free"), ("p6", "Blue lamp", "7")],
    }
    rows = [page(i, url, body="".join(CARD.format(*c) for c in cards)) for i, (url, cards) in enumerate(offers.items())]
    got = [tuple(r) for r in crawl.compare_shops(spark.createDataFrame(rows, PAGES)).collect()]
    assert got == [("blue lamp", "£", 3, 2, Decimal("5.00"), Decimal("9.00"), "a.example", "http://a.example/p2")]


def test_shops_are_compared_with_one_python_step(spark, sf_small):
    # Each step is one more Python process for every task that runs.
    plan = crawl.compare_shops(load(spark, sf_small, "listing_pages"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1

"""Whole catalogues from chosen start pages: every next-page link is followed to the end.

Each page has one next page at most. A table of jumps leads from a page to the one 1, 2, 4, 8 ...
steps ahead, and each round doubles both the jumps and what every walk has seen. A walk of a million
pages so takes twenty rounds of joins, and all walks share them. A walk that comes back to one of
its pages ends there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import job_state_dir, store_table
from tessera.plans.listings import CARD_COLUMNS, latest_pages, listing_cards, next_links
from tessera.sources import load, sink_report


@dataclass(frozen=True)
class Crawl:
    walks: DataFrame
    products: DataFrame


def walk_links(links: DataFrame, starts: DataFrame) -> DataFrame:
    """``(start_url, url, hop)``: every stored page that each start reaches, once, from hop 0 on.

    ``links`` has one row ``(url, next_url)`` per stored page.
    """
    known = links.select(F.col("url").alias("next_url"))
    jumps = store_table(links.filter("next_url is not null").join(known, "next_url", "left_semi").select("url", F.col("next_url").alias("ahead")))
    seen = store_table(starts.join(links.select(F.col("url").alias("start_url")), "start_url", "left_semi").select("start_url", F.col("start_url").alias("url"), F.lit(0).cast("long").alias("hop")))
    active, step = seen, 1
    while not active.isEmpty():
        # All pages up to ``step`` hops away are known; their jumps give as many again.
        reached = seen.join(active.select("start_url").distinct(), "start_url", "left_semi").join(jumps, "url")
        reached = reached.select("start_url", F.col("ahead").alias("url"), (F.col("hop") + step).alias("hop"))
        active = store_table(reached.join(seen, ["start_url", "url"], "left_anti").groupBy("start_url", "url").agg(F.min("hop").alias("hop")))
        seen = store_table(seen.unionByName(active))
        jumps = store_table(jumps.join(jumps.select(F.col("url").alias("ahead"), F.col("ahead").alias("further")), "ahead").select("url", F.col("further").alias("ahead")))
        step *= 2
    return seen


def crawl(pages: DataFrame, starts: Sequence[str] | None = None, output: str | None = None) -> Crawl:
    """``walks``: per start address, how many pages and products it leads to and why the walk ended.
    ``products``: the product cards of all visited pages, each page once per start.

    Only the latest fetch of an address counts. A walk ends at a page without a next-page link
    (``last_page``), at a link to an address that isn't stored (``not_stored``), or before a page
    it has already visited (``loop``). Without ``starts``, every stored page that no other page
    links to is one. With ``output`` both tables are written (replacing).
    """
    spark = pages.sparkSession
    latest = latest_pages(pages)
    links = store_table(next_links(latest))
    cards = store_table(listing_cards(latest).select(*CARD_COLUMNS))
    if starts is None:
        linked = links.filter("next_url != url").select(F.col("next_url").alias("start_url"))
        first = links.select(F.col("url").alias("start_url")).join(linked, "start_url", "left_anti")
    else:
        first = spark.createDataFrame([(s,) for s in dict.fromkeys(starts)], "start_url string")

    visits = store_table(walk_links(links.select("url", "next_url"), first).join(links, "url"))
    counts = cards.groupBy("page_id").agg(F.count(F.lit(1)).alias("cards"))
    last = F.max(F.struct("hop", "url", "next_url")).alias("last")
    ends = visits.join(counts, "page_id", "left").groupBy("start_url").agg(F.count(F.lit(1)).alias("pages"), F.sum("cards").alias("products"), last)
    stored = links.select(F.col("url").alias("_stored"))
    ended = F.when(F.col("last").isNull(), "not_stored").when(F.col("last.next_url").isNull(), "last_page").when(F.col("_stored").isNull(), "not_stored").otherwise("loop")
    none = F.lit(0).cast("long")
    walks = first.join(ends, "start_url", "left").join(stored, F.col("last.next_url") == F.col("_stored"), "left").select(
        "start_url", F.coalesce("pages", none).alias("pages"), F.coalesce("products", none).alias("products"), F.col("last.url").alias("last_url"), ended.alias("ended")
    )
    result = Crawl(walks, visits.select("start_url", "hop", "page_id").join(cards, "page_id"))
    if output:
        sink_report(result.__dict__, output)
    return result


def compare_shops(pages: DataFrame) -> DataFrame:
    """One row per product and currency that at least two shops offer: price range and cheapest offer.

    Offers come from the latest fetch of each page. A shop is the host of the page, and titles are
    compared without case and spacing. Offers are first summed up per shop, so a product that is
    offered very often is combined in parts. Of equally cheap offers, the first shop and link count.
    """
    host = F.lower(F.regexp_extract("page_url", r"^[^:/?#]+://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1))
    latest = latest_pages(pages)
    cards = listing_cards(latest).join(latest.select("page_id", F.col("url").alias("page_url")), "page_id")
    product = F.trim(F.regexp_replace(F.lower("title"), r"(?U)\s+", " "))
    offers = cards.select(product.alias("product"), "currency", host.alias("shop"), "price", "url").filter("price is not null and currency != '' and product != '' and shop != ''")
    cheapest = F.min(F.struct("price", "shop", F.col("url").isNull().alias("no_link"), "url")).alias("cheapest")
    per_shop = offers.groupBy("product", "currency", "shop").agg(F.count(F.lit(1)).alias("offers"), F.max("price").alias("max_price"), cheapest)
    both = per_shop.groupBy("product", "currency").agg(
        F.sum("offers").alias("offers"), F.count(F.lit(1)).alias("shops"), F.max("max_price").alias("max_price"), F.min("cheapest").alias("cheapest")
    )
    return both.filter("shops > 1").select(
        "product", "currency", "offers", "shops", F.col("cheapest.price").alias("min_price"), "max_price",
        F.col("cheapest.shop").alias("cheapest_shop"), F.col("cheapest.url").alias("cheapest_url"),
    )


def run_shop_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    return compare_shops(load(spark, root, "listing_pages"))


def run_crawl_from_start_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per start page; the products of all visited pages are written beside it."""
    output = job_state_dir(spark, "reports/crawl", root)
    crawl(load(spark, root, "listing_pages"), output=output)
    return spark.read.parquet(f"{output}/walks")

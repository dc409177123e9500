"""Harvest job: search specs to result pages, links, article pages and one
raw field row per article link, written as a raw shard table.

Plan: the URL grid is generated by Spark; result pages and article pages are
looked up in the stored crawl after a semi join cuts it to the wanted URLs;
each page is parsed once in a Python task; the ordered link list is numbered
with a bucketed window. The link list is saved before routing, so a stopped
harvest resumes without re-parsing result pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.functions.markup import Place
from presswatch.functions.text import parse_timestamp
from presswatch.operators.extraction import extract_article_fields, extract_fields, page_links
from presswatch.operators.harvest import (
    fill_missing_fields,
    join_fields_to_links,
    number_links,
    route_live_links,
    search_url_grid,
)
from presswatch.plans.stages import StageStore, save
from presswatch.sources.crawl import page_lookup, successful_page_per_url

OUTPUT = ["link_pos", "links", "article", "title", "commentno", "time"]


def result_pages(specs: DataFrame, crawl: DataFrame, base_url: str = K.SEARCH_BASE_URL) -> DataFrame:
    """Grid URLs with the stored HTML of each (NULL when not crawled)."""
    return page_lookup(search_url_grid(specs, base_url), crawl)


def result_links(specs: DataFrame, crawl: DataFrame, base_url: str = K.SEARCH_BASE_URL) -> DataFrame:
    """``spec_id, page, pos, link``: every teaser link of every result page."""
    lists = page_links(result_pages(specs, crawl, base_url), keys=["spec_id", "page"])
    return lists.select("spec_id", "page", F.posexplode("links").alias("pos", "link"))


def ordinary_links(links: DataFrame, marker: str = K.LIVE_MARKER) -> DataFrame:
    """Links without the live marker, numbered ``link_pos`` 0.. in
    (spec_id, page, pos) order."""
    kept = route_live_links(links, marker=marker).where(~F.col("is_live")).drop("is_live")
    return number_links(kept)


def article_fields_by_url(crawl: DataFrame, urls: DataFrame) -> DataFrame:
    """``url`` and extracted fields of the latest successful fetch of each
    wanted URL."""
    return extract_article_fields(successful_page_per_url(crawl, urls), keys=["url"])


def link_fields(specs: DataFrame, crawl: DataFrame, links: DataFrame | None = None,
                marker: str = K.LIVE_MARKER) -> DataFrame:
    """Ordinary links with their page fields (NULL where absent)."""
    links = result_links(specs, crawl) if links is None else links
    kept = ordinary_links(links, marker).select("link_pos", F.col("link").alias("links"))
    fields = article_fields_by_url(crawl, kept.select(F.col("links").alias("url")))
    return join_fields_to_links(kept, fields)


def harvest_articles(specs: DataFrame, crawl: DataFrame, store: StageStore | None = None,
                     marker: str = K.LIVE_MARKER, shard: int = 1) -> DataFrame:
    """``link_pos, links, article, title, commentno, time`` with 'NA' for
    absent pages or fields; with a store the link list (before routing) and
    the raw shard table (``shard``, ``shard_row = link_pos + 1``) are saved."""
    links = save(store, "links", result_links(specs, crawl))
    rows = fill_missing_fields(link_fields(specs, crawl, links, marker)).select(*OUTPUT)
    if store is None:
        return rows
    raw = rows.select(
        F.lit(shard).cast("int").alias("shard"), (F.col("link_pos") + 1).alias("shard_row"),
        "article", "title", "commentno", "time", "links",
    )
    saved = save(store, "raw_shard", raw)
    return saved.select((F.col("shard_row") - 1).alias("link_pos"), "links", "article", "title", "commentno", "time")


#: Where other newspapers' pages usually have an article's parts.
USUAL_PLACES = {
    "title": Place("h1", inside=Place("article")), "article": Place("p", inside=Place("article"), take="all"),
    "time": Place("time"), "commentno": Place(token="article-postingcount"),
}


def read_other_site(pages: DataFrame, places: dict[str, Place] = USUAL_PLACES, store: StageStore | None = None, shard: int = 1) -> DataFrame:
    """Pages of any site (``page_id, url, html``) as raw article rows ``page_id,
    article, title, commentno, time, links``; ``places`` says where each of the four
    texts stands. 'NA' stands for an absent one. With a store they are saved as a raw
    shard, whose rows are numbered by ``page_id``."""
    rows = extract_fields(pages, ["page_id", "url"], places, K.MISSING_FIELD)
    raw = rows.select(F.lit(shard).alias("shard"), F.col("page_id").alias("shard_row"), "article", "title", "commentno", "time", F.col("url").alias("links"))
    return save(store, "other_site_shard", raw).select(F.col("shard_row").alias("page_id"), "article", "title", "commentno", "time", "links")


def search_coverage(specs: DataFrame, crawl: DataFrame, store: StageStore | None = None) -> DataFrame:
    """How far each search reached before its page limit cut it off: its distinct
    ``articles``, those ``dated``, their ``first_date`` and ``last_date``, those dated
    ``outside`` the days asked for, and ``gap_days`` from the first day asked for to the
    earliest article from then on."""
    links = route_live_links(save(store, "links", result_links(specs, crawl))).where(~F.col("is_live")).select("spec_id", F.col("link").alias("url")).distinct()
    dates = article_fields_by_url(crawl, links).select("url", parse_timestamp("time").alias("date"))
    found = specs.select("spec_id", "from_date", "to_date").join(links.join(dates, "url", "left"), "spec_id", "left")
    day = F.to_date("date")
    return found.groupBy("spec_id", "from_date", "to_date").agg(
        F.count("url").alias("articles"), F.count("date").alias("dated"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_if((day < F.col("from_date")) | (day > F.col("to_date"))).alias("outside"),
        F.date_diff(F.min(F.when(day >= F.col("from_date"), day)), "from_date").alias("gap_days"))


def recrawl_queue(specs: DataFrame, crawl: DataFrame, store: StageStore | None = None) -> DataFrame:
    """Search pages and articles that the harvest needs but has no usable stored
    page for: ``kind``, ``url``, ``reason`` (``missing``: never fetched;
    ``failed``: no fetch has HTML; ``no_text``: an article page without body
    text), how often it is ``wanted``, ``tries`` and ``last_try``."""
    links = route_live_links(save(store, "links", result_links(specs, crawl))).where(~F.col("is_live"))
    needed = search_url_grid(specs).select(F.lit("search").alias("kind"), "url").unionAll(links.select(F.lit("article").alias("kind"), F.col("link").alias("url")))
    needed = needed.groupBy("kind", "url").agg(F.count("*").alias("wanted"))
    tried = crawl.groupBy("url").agg(F.count("*").alias("tries"), F.max("fetched_at").alias("last_try"), F.max(F.col("html").isNotNull()).alias("stored"))
    fields = article_fields_by_url(crawl, links.select(F.col("link").alias("url")))
    readable = fields.where(F.col("article").rlike(r"(?U)\S")).select("url", F.lit(True).alias("readable"))
    reason = (F.when(F.col("tries").isNull(), "missing").when(~F.col("stored"), "failed")
              .when((F.col("kind") == "article") & F.col("readable").isNull(), "no_text"))
    queue = needed.join(tried, "url", "left").join(readable, "url", "left").withColumn("reason", reason).where("reason is not null")
    return save(store, "recrawl_queue", queue.select("kind", "url", "reason", "wanted", F.coalesce("tries", F.lit(0).cast("long")).alias("tries"), "last_try"))


def search_term_overlap(specs: DataFrame, crawl: DataFrame, store: StageStore | None = None) -> DataFrame:
    """Per search term: its searches, result pages (all and stored), links to
    ordinary articles, distinct articles, and those that no other term finds."""
    terms = specs.select("spec_id", "query")
    pages = page_lookup(search_url_grid(specs), crawl).join(terms, "spec_id").groupBy("query").agg(F.count("*").alias("pages"), F.count("html").alias("pages_stored"))
    links = route_live_links(save(store, "links", result_links(specs, crawl))).where(~F.col("is_live"))
    found = links.join(terms, "spec_id").groupBy("query", "link").agg(F.count("*").alias("n"))
    articles = found.groupBy("query").agg(F.sum("n").alias("links"), F.count("*").alias("articles"))
    single = found.groupBy("link").agg(F.count("*").alias("terms"), F.min("query").alias("query")).where("terms = 1")
    only = single.groupBy("query").agg(F.count("*").alias("only_here"))
    counted = specs.groupBy("query").agg(F.count("*").alias("searches"))
    for part in (pages, articles, only):
        counted = counted.join(part, "query", "left")
    return counted.na.fill(0).select("query", "searches", "pages", "pages_stored", "links", "articles", "only_here")

"""The archive: article and paragraph tables that grow shard by shard.

A new shard is compared with digests of what the tables hold; only its new articles
and paragraphs are cleaned, numbered and added. Ids never move, so hand codes, reviews
and model replies stay aligned, and older shards aren't read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch import constants as K
from presswatch.operators.inference import build_chat_requests
from presswatch.operators.ordering import number_paragraphs
from presswatch.operators.segment import first_places, keyword_filter, paragraphs_at
from presswatch.plans.clean import clean_articles, with_body_key
from presswatch.plans.stages import StageStore, save
from presswatch.sources.stages import GrowingTable

PARAGRAPH = ["id_paragraph", "id", "article_id", "pos", "article", "title", "links", "date", "comments", "length_par", "article_small"]


def _last(table: DataFrame | None, column: str) -> int:
    return 0 if table is None else table.agg(F.max(column)).first()[0] or 0


def _content() -> list:
    """Number of rows, and a sum that tells their contents apart."""
    return [F.count("*").alias("rows"), F.sum(F.pmod(F.xxhash64("article", "title", "commentno", "time", "links"), F.lit(1 << 40))).alias("content")]


@dataclass(frozen=True)
class Archive:
    """``articles`` has the columns of ``clean_articles``, ``body`` (digest of the raw
    text) and ``shard`` (the one that brought the article); ``paragraphs`` has all
    numbered paragraphs, their ``digest`` and ``shard``; ``shards`` lists what was added."""

    articles: GrowingTable
    paragraphs: GrowingTable
    shards: GrowingTable

    @classmethod
    def below(cls, spark, path: str) -> Archive:
        return cls(*(GrowingTable(spark, f"{path}/{name}") for name in ("articles", "paragraphs", "shards")))

    def new_shards(self, raw: DataFrame) -> list[int]:
        """Shards of ``raw`` that weren't added yet. Raises if one that was has another
        number of rows now: a shard never changes."""
        added = self.shards.read()
        known = {} if added is None else {r.shard: r["rows"] for r in added.collect()}  # a row per shard
        counts = {r.shard: r["count"] for r in raw.groupBy("shard").count().collect()}
        if changed := [s for s, n in counts.items() if known.get(s, n) != n]:
            raise ValueError(f"shards {sorted(changed)} changed after they were added")
        return sorted(set(counts) - set(known))

    def add_articles(self, raw: DataFrame) -> None:
        """Add the articles of ``raw`` whose body is new, with the next free ids."""
        known, raw = self.articles.read(), with_body_key(raw)
        new = raw if known is None else raw.join(known.select("body"), "body", "left_anti")
        last = _last(known, "article_id")
        added = clean_articles(new, keep=("body", "shard")).withColumn("article_id", F.col("article_id") + last)
        self.articles.add(added.withColumn("id", F.col("article_id").cast("string")))

    def add_paragraphs(self, shards: list[int]) -> None:
        """Add the paragraphs of articles from ``shards`` whose text is new."""
        articles, known = self.articles.read().where(F.col("shard").isin(shards)), self.paragraphs.read()
        places = first_places(articles)
        if known is not None:
            places = places.join(known.select("digest"), "digest", "left_anti")
        last = _last(known, "id_paragraph")
        numbered = number_paragraphs(places).withColumn("id_paragraph", F.col("id_paragraph") + last)
        self.paragraphs.add(paragraphs_at(articles, numbered, keep=("shard",)))

    def add(self, raw: DataFrame, paragraphs: bool = True) -> None:
        """Add all shards of ``raw`` that are new. Adding a shard again changes nothing,
        also after a stop half-way."""
        shards = self.new_shards(raw)
        if not shards:
            return
        batch = raw.where(F.col("shard").isin(shards))
        self.add_articles(batch)
        if paragraphs:
            self.add_paragraphs(shards)
        self.shards.add(batch.groupBy("shard").agg(*_content()))

    def next_shard(self, rows: DataFrame, after: int) -> int:
        """The number for a new shard with these ``rows``, above ``after`` and all shards
        added so far; the same number again for a shard that was added already."""
        content, added = tuple(rows.agg(*_content()).first()), self.shards.read()
        later = [] if added is None else added.where(F.col("shard") > after).collect()  # a row per shard
        return next((r.shard for r in later if (r["rows"], r["content"]) == content), max([after, *(r.shard for r in later)]) + 1)


def merge_newest(archive: Archive, raw: DataFrame) -> DataFrame:
    """The archive's articles after its newest shard: ``is_new`` marks those that it
    brought, and ``batch_rows`` counts its rows with the article's body."""
    newest = _last(raw, "shard")
    archive.add(raw.where(F.col("shard") < newest), paragraphs=False)
    archive.add(raw.where(F.col("shard") == newest), paragraphs=False)
    counts = with_body_key(raw.where(F.col("shard") == newest)).groupBy("body").agg(F.count("*").alias("batch_rows"))
    merged = archive.articles.read().withColumn("is_new", F.col("shard") == newest).join(counts, "body", "left")
    return merged.withColumn("batch_rows", F.coalesce("batch_rows", F.lit(0).cast("long")))


def extend_study(archive: Archive, raw: DataFrame, harvest: DataFrame, stems: tuple[str, ...] = K.TOPIC_STEMS, store: StageStore | None = None) -> DataFrame:
    """New topic paragraphs of a harvest (``link_pos`` and the raw columns), which joins
    the archive of ``raw`` as the next shard. With a store, the shard and the model
    requests for these paragraphs are saved."""
    archive.add(raw)
    shard = archive.next_shard(harvest, _last(raw, "shard"))
    rows = harvest.select(F.lit(shard).alias("shard"), (F.col("link_pos") + 1).alias("shard_row"), "article", "title", "commentno", "time", "links")
    archive.add(save(store, "new_shard", rows))
    new = keyword_filter(archive.paragraphs.read().where(F.col("shard") == shard), col="article", stems=stems).select(*PARAGRAPH)
    save(store, "new_requests", build_chat_requests(new))
    return new

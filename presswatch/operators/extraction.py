"""Extraction jobs over a page table ``(…keys, url, html)``.

Each job parses every page once inside a ``mapInArrow`` task (Arrow batches in,
Arrow batches out) and reads the texts at all wanted places
(:class:`presswatch.functions.markup.Place`) in the same walk; picking, exploding,
numbering and joining stay in Spark. Select and filter pages *before* calling
these: Spark cannot push a filter through a Python stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from presswatch.functions.markup import ARTICLE_FIELDS, BODY_PARAGRAPHS, PAGE_METADATA, Place, result_links
from presswatch.session import ship_package


def _reader(keys: list[str], html_col: str, url_col: str | None, places: dict[str, Place]):
    def run(batches):
        import pyarrow as pa

        from presswatch.functions.markup import absolute_url, parse, texts_at

        for batch in batches:
            urls = batch.column(url_col).to_pylist() if url_col else [None] * len(batch)
            found: list[list] = [[] for _ in places]
            for html, url in zip(batch.column(html_col), urls):
                for texts, place, column in zip(texts_at(parse(html.as_py()), list(places.values())), places.values(), found):
                    column.append([absolute_url(url, t) for t in texts] if place.attribute == "href" and url else texts)
            arrays = [batch.column(k) for k in keys] + [pa.array(column, pa.list_(pa.string())) for column in found]
            yield pa.RecordBatch.from_arrays(arrays, names=keys + list(places))

    return run


def texts_at(pages: DataFrame, keys: list[str], places: dict[str, Place], url_col: str | None = None, html_col: str = "html") -> DataFrame:
    """``keys`` and, for each named place, the list of its texts on the page, in
    document order; empty without a match or a page. One pass serves all places.
    With ``url_col``, links (``href``) are made absolute."""
    ship_package(pages.sparkSession)
    inputs = list(dict.fromkeys(keys + [c for c in (url_col, html_col) if c]))
    schema = StructType([pages.schema[k] for k in keys] + [StructField(name, ArrayType(StringType())) for name in places])
    return pages.select(*inputs).mapInArrow(_reader(keys, html_col, url_col, places), schema)


def text_of(name: str, place: Place, missing: str | None = None) -> Column:
    """One text for the column ``name`` of :func:`texts_at`: its only one, or for a
    place that takes all matches their texts as lines, empty ones left out;
    ``missing`` without a match."""
    one = F.array_join(F.array_remove(name, ""), "\n") if place.take == "all" else F.get(name, 0)
    return F.when(F.size(name) > 0, one).otherwise(F.lit(missing)).alias(name)


def extract_fields(pages: DataFrame, keys: list[str], places: dict[str, Place], missing: str | None = None) -> DataFrame:
    """One row per page: ``keys`` and the text at each named place."""
    return texts_at(pages, keys, places).select(*keys, *(text_of(name, place, missing) for name, place in places.items()))


def page_links(pages: DataFrame, keys: list[str], container_class: str = "teaser-inner") -> DataFrame:
    """Per page, the ordered list of absolute links inside exact
    ``container_class`` blocks (``links`` array; empty for a missing page)."""
    return texts_at(pages, keys, {"links": result_links(container_class)}, url_col="url")


def extract_links(pages: DataFrame, keys: list[str], container_class: str = "teaser-inner") -> DataFrame:
    """One row per link: keys, ``pos`` (document order) and ``link``."""
    return page_links(pages, keys, container_class).select(*keys, F.posexplode("links").alias("pos", "link"))


def extract_article_fields(pages: DataFrame, keys: list[str], places: dict[str, Place] = ARTICLE_FIELDS) -> DataFrame:
    """First comment count, first time, last body and last title, as text
    with one line per block element; NULL where absent."""
    return extract_fields(pages, keys, places)


def extract_body_paragraphs(pages: DataFrame, keys: list[str], place: Place = BODY_PARAGRAPHS) -> DataFrame:
    """One row per ``p`` inside the first article body: ``pos``, ``text``."""
    return texts_at(pages, keys, {"texts": place}).select(*keys, F.posexplode("texts").alias("pos", "text"))


def extract_page_metadata(pages: DataFrame, keys: list[str], places: dict[str, Place] = PAGE_METADATA, missing: str = "N/A") -> DataFrame:
    """Title, author and publication date text; 'N/A' where absent."""
    return extract_fields(pages, keys, places, missing)


DEFAULT_CLASSES = ("article-title", "article-origins", "article-pubdate", "ad")


def extract_by_class(pages: DataFrame, keys: list[str], classes: tuple[str, ...] = DEFAULT_CLASSES) -> DataFrame:
    """One row per element carrying a class token: ``selector``, ``pos``
    (order among that class's matches) and trimmed ``text``."""
    places = {f"class{i}": Place(token=token, take="all", plain=True) for i, token in enumerate(classes)}
    named = F.array(*(F.struct(F.lit(token).alias("selector"), F.col(name).alias("texts")) for name, token in zip(places, classes)))
    found = texts_at(pages, keys, places).select(*keys, F.explode(named).alias("of"))
    return found.select(*keys, "of.selector", F.posexplode("of.texts").alias("pos", "text"))

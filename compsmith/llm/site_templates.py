"""Extract the main text of web pages by removing site templates.

Every element subtree is hashed, Spark counts the hashes per host, and subtrees that occur on
several of a host's pages are removed. Frequency counts miss boilerplate that varies between pages,
such as reader comments, so the remaining content is filtered using markup heuristics.
"""

from collections.abc import Collection, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    regexp_extract,
    when,
)
from xxhash import xxh3_64_digest

from compsmith.llm.html_tree import Node, parse
from compsmith.llm.keyed import KEY_TYPE, KeyedTable
from compsmith.operators.joins import join_summary
from compsmith.scratch import materialize, materialized

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_MAX_HOT_HOSTS = 1000
_HASHED_PAGES_SCHEMA = (
    f"key {KEY_TYPE}, host string, content binary, "
    "subtrees array<struct<digest: bigint, inner: boolean>>"
)


def extract_main_text(
    pages: DataFrame,
    *,
    min_pages: int = 3,
    article_min_pages: int = 5,
    article_min_share: float = 0.9,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` and ``n_template_blocks``, the count of template blocks removed.

    A subtree is part of a host's template if it occurs on at least ``min_pages`` of the host's
    pages, regardless of the host's total page count; pages with identical text count once. Because
    articles quote each other, a subtree inside an ``article`` or ``main`` element must occur on at
    least ``article_min_pages`` pages and at least ``article_min_share`` of the host's pages.
    Outside those elements, repeated prose is removed like any other block.

    Navigation, headers, footers, sidebars, notices, adverts, forms, scripts and comments are also
    removed, as is everything outside the article if the page marks one. Character references are
    decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.

    Null or empty HTML produces an empty string. Pages are parsed in full regardless of length,
    nesting depth or missing tags. A page whose URL is null or has no host has no template.
    Duplicate rows get identical results. See ``keyed`` for the handling of null ids, empty tables
    and column name collisions.
    """
    table = KeyedTable(pages, id_column, url=url_column, html=html_column)
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    # Give each page without a host its own synthetic host, which also avoids a skewed join key.
    fallback_host = concat(lit("/"), col("key.content").cast("string"))
    keyed_df = table.rows.withColumn(
        "host", when(host != "", host).otherwise(fallback_host)
    )

    # Materialize the hashes so that counting and matching share a single scan of the pages.
    hashes = keyed_df.select("key", "host", "html").mapInArrow(
        _hash_subtrees, _HASHED_PAGES_SCHEMA
    )
    with materialized(hashes) as hashed_pages:
        templates = materialize(
            _find_page_templates(
                hashed_pages, min_pages, article_min_pages, article_min_share
            )
        )

    # Compress pages before the join because Spark's shuffle codec compresses prose poorly.
    compress_udf = arrow_udf(_compress_pages, "binary")
    extract_udf = arrow_udf(
        _extract_page_texts, "text string, n_template_blocks bigint"
    )
    extracted_df = (
        table.rows.withColumn("compressed", compress_udf("html"))
        .join(templates, "key", "left")
        .withColumn("main", extract_udf("compressed", "template"))
    )
    return table.restore(
        extracted_df,
        text=col("main.text"),
        n_template_blocks=col("main.n_template_blocks"),
    )


def strip_template(
    nodes: list[Node], template: Collection[int] = ()
) -> tuple[str, int]:
    """Return a page's main text without ``template`` subtrees, and their number of text blocks."""
    template_nodes, boilerplate_nodes = set(), set()
    for node in nodes:
        if node.digest in template or node.parent in template_nodes:
            template_nodes.add(node)
        elif node.furniture or node.hinted or node.parent in boilerplate_nodes:
            boilerplate_nodes.add(node)
    removed = template_nodes | boilerplate_nodes
    blocks = [node for node in nodes if node.text and node not in removed]
    blocks = [block for block in blocks if block.in_main] or blocks
    blocks = [block for block in blocks if block.in_article] or blocks
    return "\n\n".join(block.text for block in blocks), sum(
        bool(node.text) for node in template_nodes
    )


def _find_page_templates(
    hashed_pages: DataFrame,
    min_pages: int,
    article_min_pages: int,
    article_min_share: float,
) -> DataFrame:
    """Return, per page ``key``, the digests of its subtrees that are in its host's ``template``."""
    subtrees = hashed_pages.select("key", "host", "content", inline("subtrees"))
    host_totals = hashed_pages.groupBy("host").agg(
        count_distinct("content").alias("total")
    )
    in_main = col("inner")
    page_count = col("count")
    frequent_subtrees = (
        subtrees.groupBy("host", "digest", "inner")
        .agg(count_distinct("content").alias("count"), count("*").alias("holders"))
        .filter(page_count >= when(in_main, article_min_pages).otherwise(min_pages))
    )
    templates = (
        join_summary(frequent_subtrees, host_totals, ["host"], "total", _MAX_HOT_HOSTS)
        .filter(~in_main | (page_count >= article_min_share * col("total")))
        .select("host", "digest", "holders")
    )
    return (
        join_summary(subtrees, templates, ["host", "digest"], "holders")
        .filter(col("holders").isNotNull())
        .groupBy("key")
        .agg(collect_set("digest").alias("template"))
    )


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's key, host, text hash and distinct subtree digests."""
    subtree_type = pa.list_(pa.struct({"digest": pa.int64(), "inner": pa.bool_()}))
    for batch in batches:
        text_hashes, subtrees = [], []
        for page in batch["html"]:
            nodes = parse(page.as_py() or "")
            text_hashes.append(xxh3_64_digest(strip_template(nodes)[0].encode()))
            subtrees.append(
                sorted({node.digest: node.in_main for node in nodes}.items())
            )
        columns = [pa.array(text_hashes, pa.binary()), pa.array(subtrees, subtree_type)]
        yield pa.record_batch(
            [batch["key"], batch["host"], *columns],
            ["key", "host", "content", "subtrees"],
        )


def _compress_pages(pages: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        (compress((page.as_py() or "").encode()) for page in pages), pa.binary()
    )


def _extract_page_texts(compressed: pa.Array, templates: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    results = (
        strip_template(
            parse(decompress(page.as_py()).decode()), set(template.as_py() or ())
        )
        for page, template in zip(compressed, templates)
    )
    return pa.array(
        results, pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})
    )

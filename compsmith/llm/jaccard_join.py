"""Exact Jaccard similarity self-join of documents on word shingles.

PartEnum signatures generate candidates, whose shingles are then compared in tiles. Near-duplicates
share hundreds of signatures, so each signature's documents are grouped under a leader. A text is
then shuffled once per leader rather than once per signature.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    row_number,
    sort_array,
)

from compsmith.llm.arrays import (
    ODD_MULTIPLIER,
    run_start_mask,
    distinct_per_row,
    flatten_lists,
    mix64,
    make_text_udf,
)
from compsmith.llm.bloom import might_contain_key
from compsmith.llm.keyed import KeyedTable, id_from_key, make_key
from compsmith.llm.links import (
    MAX_HOT_KEYS,
    Links,
    compare_in_tiles,
    group_exact_duplicates,
    digest,
    summarize_links,
)
from compsmith.llm.partenum import PartEnum
from compsmith.llm.repeats import find_shared_hashes
from compsmith.llm.words import split_words
from compsmith.operators.joins import join_summary
from compsmith.scratch import materialize

_SHINGLES_PER_BLOCK = 2**19
_COLUMNS_PER_PRODUCT = 4096


def link_similar_documents(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    parts: int = 3,
    tolerated: int = 1,
    block_size: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A shingle set contains the distinct
    n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Adds ``n_shingles``,
    ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum id in the
    row's connected component) and ``kept`` (true for one row per component). ``parts`` and
    ``tolerated`` tune ``PartEnum``, and each task compares two blocks of up to roughly
    ``block_size`` distinct texts. None of these three parameters affects the result.

    Null, empty and blank texts have no shingles or links and are kept. Long texts are never
    truncated. Duplicate rows are linked like any other exact duplicates, and one of them is kept.
    See ``keyed`` for the handling of null ids, empty tables and column name collisions.
    """
    table = KeyedTable(documents, id_column, text=text_column)
    texts = table.rows.select("key", "text")
    scheme = PartEnum(threshold, parts, tolerated)

    def count_shingles(chunk: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(hash_shingles(chunk, shingle_words)[0], minlength=len(chunk))
        )

    def compute_signatures(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return scheme.signatures(*hash_shingles(chunk, shingle_words))

    def find_similar_pairs(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> Links:
        rows, hashes = hash_shingles(tile["text"], shingle_words)
        sizes = np.bincount(rows, minlength=len(tile))
        overlaps = _intersection_sizes(rows, hashes, len(tile), left, right)
        shared_earlier_groups = _intersection_sizes(
            *flatten_lists(tile["earlier_groups"]), len(tile), left, right
        )
        is_similar = scheme.are_similar(overlaps, sizes[left, None] + sizes[right])
        yield np.nonzero(is_similar & (shared_earlier_groups == 0))

    shingle_count = make_text_udf(count_shingles, "bigint")("text").alias("size")
    doc_stats = materialize(
        texts.select("key", digest("text").alias("digest"), shingle_count)
    )
    catalog = doc_stats.filter(col("size") > 0)
    classes = group_exact_duplicates(catalog)
    expected_signatures = catalog.agg(
        F.sum(col("size") * scheme.signatures_per_element + parts)
    ).first()[0]

    # Zero out the ids so that exact duplicates share a key and are not candidates for each other.
    texts_by_content = texts.withColumn("key", make_key(lit(0), col("key.content")))
    groups = _build_candidate_groups(
        find_shared_hashes(
            texts_by_content, compute_signatures, expected_signatures or 0
        )
    )
    members = materialize(
        classes.join(groups, col("key.content") == col("content"))
        .select(
            "key",
            "copies",
            "size",
            "groups",
            posexplode("groups").alias("place", "group"),
        )
        .withColumn("earlier_groups", F.slice("groups", 1, col("place")))
        .drop("groups", "place")
    )
    block_fraction = greatest(lit(1 / block_size), col("size") / _SHINGLES_PER_BLOCK)
    links = compare_in_tiles(
        members,
        texts.filter(might_contain_key(members)),
        find_similar_pairs,
        block_fraction,
    )

    is_first_for_key = row_number().over(Window.partitionBy("key").orderBy("key")) == 1
    return table.restore(
        table.rows.join(summarize_links(catalog, classes, links), "key", "left"),
        n_shingles=coalesce("size", lit(0)),
        n_links=coalesce("n_links", lit(0)),
        component_id=id_from_key(coalesce("component", "key")),
        kept=col("component").isNull()
        | ((col("component") == col("key")) & is_first_for_key),
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each text's distinct shingles."""
    words = split_words(pc.ascii_lower(texts))
    rows, hashes = words.rows, words.hashes.copy()
    for offset in range(1, shingle_words):
        extended_hashes = hashes[:-offset] * ODD_MULTIPLIER + words.hashes[offset:]
        np.copyto(
            hashes[:-offset], extended_hashes, where=rows[:-offset] == rows[offset:]
        )
    is_shingle_start = run_start_mask(rows)
    is_shingle_start[words.openings(shingle_words)] = True
    return distinct_per_row(rows[is_shingle_start], mix64(hashes[is_shingle_start]))


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return the sorted candidate ``groups`` for each text's ``content`` hash.

    Each signature starts as its own group. Two rounds of label propagation relabel each group,
    first with its minimum member and then with the minimum group of any member. This collapses
    near-duplicates into one or two groups. Stopping after two rounds limits transitive chaining,
    which keeps unrelated texts separate.
    """
    content = col("key.content")
    assignments = signatures.select(
        content.alias("content"), content.alias("home"), col("hashes").alias("groups")
    )
    for _ in range(2):
        members = materialize(assignments).select(
            "content", "home", explode("groups").alias("group")
        )
        leaders = members.groupBy("group").agg(
            F.min("home").alias("to"), count("*").alias("n")
        )
        assignments = (
            join_summary(members, leaders, ["group"], "n", MAX_HOT_KEYS)
            .groupBy("content")
            .agg(
                sort_array(collect_set("to")).alias("groups"), F.min("to").alias("home")
            )
        )
    return assignments.drop("home")


def _intersection_sizes(
    rows: np.ndarray,
    items: np.ndarray,
    num_sets: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set.

    ``left`` and ``right`` index into ``num_sets`` sets. Items that occur in only one set are
    ignored, so a set's intersection with itself may be smaller than its size.
    """
    order = np.argsort(items)
    is_run_start = run_start_mask(items[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = rows[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, (start, start + _COLUMNS_PER_PRODUCT)))
        incidence = np.zeros((num_sets, columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps

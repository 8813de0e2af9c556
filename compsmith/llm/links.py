"""Compute link counts and connected components of candidates without materializing pairs.

Exact duplicates are collapsed into one equivalence *class* before comparison. Each group of classes
is split into blocks of bounded weight, and each pair of blocks (a *tile*) is compared in one task.
A tile returns one row per class, with its link count and the minimum class reachable in that tile.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from compsmith.llm.keyed import KEY_TYPE
from compsmith.llm.shards import task_count
from compsmith.operators.joins import join_summary
from compsmith.scratch import materialize

Links = Iterator[tuple[np.ndarray, np.ndarray]]
"""Batches of linked pairs, given as indices into the left and right row lists."""

Comparison = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Links]
"""A function that takes a tile and two lists of row indices and yields each linked pair once."""

MAX_HOT_KEYS = 10_000
"""Maximum number of keys a join broadcasts. Skewed keys with a larger share of rows are salted."""


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the column values."""
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def group_exact_duplicates(catalog: DataFrame) -> DataFrame:
    """Return the minimum ``key``, the ``size`` and the number of ``copies`` per ``digest``."""
    return materialize(
        catalog.groupBy("digest").agg(
            F.min("key").alias("key"),
            F.min("size").alias("size"),
            count("*").alias("copies"),
        )
    )


def compare_in_tiles(
    members: DataFrame, contents: DataFrame, compare: Comparison, block_fraction: Column
) -> DataFrame:
    """Compare the classes within each ``group`` and return ``key``, ``n_links`` and ``root``.

    ``members`` has one row per group and class, and each row occupies ``block_fraction`` of a
    block. ``contents`` provides the columns that ``compare`` reads. It is joined on ``key`` and
    may contain duplicate keys.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"),
        ceil(F.sum(least(block_fraction, lit(1.0)))).alias("blocks"),
    )
    block_assignments = (
        join_summary(
            members,
            group_sizes.filter(col("blocks") > 1),
            ["group"],
            "members",
            MAX_HOT_KEYS,
        )
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("key"), "blocks"))
        .drop("members")
    )
    block_contents = contents.join(
        materialize(block_assignments), "key"
    ).dropDuplicates(["key", "group"])
    tiles = (
        block_contents.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
        .repartition(task_count(members.sparkSession), "group", "low", "high")
        .groupBy("group", "low", "high")
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile.combine_chunks().to_batches()[0], compare)

    schema = f"key {KEY_TYPE}, n_links bigint, root {KEY_TYPE}"
    return materialize(tiles.applyInArrow(process_tile, schema))


def summarize_links(
    catalog: DataFrame, classes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``size``, ``n_links`` and the ``component`` key for each distinct catalog ``key``."""
    link_counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(
        links.filter(col("key") != col("root")).select("key", "root")
    )
    per_class = (
        classes.join(link_counts, "key", "left")
        .join(roots, "key", "left")
        .select(
            "digest",
            "copies",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "key").alias("component"),
        )
    )
    per_row = join_summary(catalog, per_class, ["digest"], "copies", MAX_HOT_KEYS)
    return materialize(per_row.select("key", "size", "n_links", "component").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each key to the minimum key in its connected component.

    Each edge must point from a ``key`` to a smaller ``root``. A component's minimum key has no
    output row. Each iteration links a key's other neighbours to its minimum neighbour and applies
    pointer jumping, which halves path lengths. Iterations are materialized to scratch space, and
    keys with a high in-degree are salted.
    """
    while True:
        min_root = F.min("root").over(Window.partitionBy("key"))
        edges = materialize(edges.distinct().withColumn("least", min_root))
        is_parent_edge = col("root") == col("least")
        parents = (
            edges.filter(is_parent_edge).select("key", "root").toDF("least", "further")
        )
        jumps = materialize(edges.groupBy("least").count().join(parents, "least"))
        if (
            jumps.select("least")
            .union(edges.filter(~is_parent_edge).select("least"))
            .count()
            == 0
        ):
            return edges.select("key", "root")
        edges = join_summary(edges, jumps, ["least"], "count", MAX_HOT_KEYS).select(
            when(is_parent_edge, col("key")).otherwise(col("root")).alias("key"),
            coalesce("further", "least").alias("root"),
        )


def _compute_tile_links(tile: pa.RecordBatch, compare: Comparison) -> pa.Table:
    ids, content_hashes = (field.to_numpy() for field in tile["key"].flatten())
    tile = tile.take(np.lexsort((content_hashes, ids)))
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left_indices, right_indices in compare(tile, left, right):
        unique_pairs = left_indices < right_indices if low == high else slice(None)
        src = left[left_indices[unique_pairs]]
        dst = right[right_indices[unique_pairs]]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        _union_edges(roots, src, dst)
    keys = pa.StructArray.from_arrays(tile["key"].flatten(), ["id", "content"])
    return pa.table(
        {"key": keys, "n_links": link_counts, "root": keys.take(roots)}
    ).filter(link_counts > 0)


def _union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges in place into ``roots``, a union-find array of each node's component minimum."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents

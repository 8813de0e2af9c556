"""Near-duplicate vector detection using exact cosine similarity with early pruning.

Vectors are projected onto the principal axes of the whole table, so that the leading dimensions
carry most of their magnitude. Each tile accumulates dot products a few dimensions at a time. The
contribution of the remaining dimensions is bounded by the product of their norms (Cauchy-Schwarz),
and a vector is pruned from the tile once none of its pairs can reach the threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    greatest,
    lit,
    mode,
    struct,
    xxhash64,
)

from compsmith.llm.keyed import KeyedTable, id_from_key, make_key
from compsmith.llm.links import (
    Links,
    compare_in_tiles,
    group_exact_duplicates,
    digest,
    summarize_links,
)
from compsmith.scratch import materialize

_MAX_ROTATED_DIMENSIONS = 4096
_VALUES_PER_BLOCK = 2**22
_ROWS_PER_CHUNK = 64
# Much larger than the rounding error of the rotation, so that no true match is pruned.
_EPSILON = 1e-9


def link_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    label_column: str | None = None,
    block_size: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``threshold``.

    Adds ``n_links`` (the number of other directly linked rows), ``component_id`` (the smallest ID
    in the row's connected component) and ``kept`` (whether the row has that ID). If
    ``label_column`` is set, only rows with the same label are compared. Regardless of label skew,
    a task holds two blocks of about ``block_size`` distinct vectors, or fewer for very
    high-dimensional vectors. Each vector is shuffled once per block of its label, so larger blocks
    reduce shuffle volume.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different lengths are never linked. Duplicate
    rows are linked to each other like any other exact duplicates. See ``keyed`` for how null IDs,
    empty tables and column name collisions are handled.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1.")
    label_kwargs = {"label": label_column} if label_column else {}
    table = KeyedTable(vectors, id_column, vector=vector_column, **label_kwargs)
    label = col("label") if label_column else lit(0)
    values = col("vector").cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    is_valid = label.isNotNull() & is_finite & exists(values, lambda x: x != 0)
    # Hashing skips nulls, so include the size to distinguish vectors that differ only by extra nulls.
    content_hash = xxhash64("key.content", F.size("vector"))
    keyed_df = table.rows.withColumn("key", make_key(col("id"), content_hash))
    valid_df = keyed_df.filter(is_valid).select("key", "vector", label.alias("label"))

    size = F.size("vector").alias("size")
    dedup_key = struct(
        struct("label", size).alias("group"), digest("vector").alias("hash")
    )
    digests_df = materialize(valid_df.select("key", size, dedup_key.alias("digest")))
    duplicate_groups_df = group_exact_duplicates(digests_df)
    num_dimensions = duplicate_groups_df.agg(mode("size")).first()[0] or 0
    axes = vectors.sparkSession.sparkContext.broadcast(
        principal_axes(valid_df, num_dimensions)
    )

    def compare_tile(
        tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> Links:
        matrix = _to_scaled_matrix(tile["vector"])
        return similar_pairs(matrix[left], matrix[right], axes.value, threshold)

    members_df = duplicate_groups_df.select("key", "copies", "size", "digest.group")
    block_fraction = greatest(lit(1 / block_size), col("size") / _VALUES_PER_BLOCK)
    links_df = compare_in_tiles(
        members_df, valid_df.drop("label"), compare_tile, block_fraction
    )
    component_id = id_from_key(coalesce("component", "key"))
    return table.restore(
        keyed_df.join(
            summarize_links(digests_df, duplicate_groups_df, links_df), "key", "left"
        ),
        n_links=coalesce("n_links", lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("id")),
    )


def principal_axes(vectors: DataFrame, num_dimensions: int) -> np.ndarray:
    """Compute the principal axes of the L2-normalized vectors of length ``num_dimensions``.

    The axes are returned as columns, in descending order of eigenvalue. The vectors are not
    mean-centred, because cosine similarity is measured from the origin.
    """
    if not 0 < num_dimensions <= _MAX_ROTATED_DIMENSIONS:
        return np.empty((0, 0))

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((num_dimensions, num_dimensions))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["vector"]))
            partial_gram += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"line": np.arange(num_dimensions), "sums": list(partial_gram)}
        )

    def sum_partial_rows(partials: pa.Table) -> pa.Table:
        sums = (
            partials["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_dimensions)
        )
        return pa.table({"line": partials["line"][:1], "sums": [sums.sum(axis=0)]})

    schema = "line bigint, sums array<double>"
    matching_df = vectors.select("vector").filter(F.size("vector") == num_dimensions)
    gram_df = (
        matching_df.mapInArrow(compute_partial_gram, schema)
        .groupBy("line")
        .applyInArrow(sum_partial_rows, schema)
    )
    gram_matrix = np.stack(gram_df.toArrow().sort_by("line")["sums"].to_numpy())
    return np.linalg.eigh(gram_matrix).eigenvectors[:, ::-1].copy()


def similar_pairs(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float
) -> Links:
    """Yield ``left`` and ``right`` row indices of pairs with cosine similarity >= ``threshold``.

    Left rows are processed in small chunks, so memory stays linear even if every pair matches.
    Vectors whose length does not match ``axes`` are not rotated, which only delays pruning.
    """
    iter_stages = partial(
        _iter_projection_stages, axes=axes, step=max(16, left.shape[1] // 8)
    )
    stages = list(zip(iter_stages(left), iter_stages(right)))
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        rows = np.arange(len(left))[start : start + _ROWS_PER_CHUNK]
        columns = np.arange(len(right))
        partial_dots = np.zeros((len(rows), len(columns)))
        for (left_part, left_tail_norms), (right_part, right_tail_norms) in stages:
            partial_dots += left_part[rows] @ right_part[columns].T
            is_candidate = (
                partial_dots
                + np.outer(left_tail_norms[rows], right_tail_norms[columns])
                >= threshold - _EPSILON
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if not row_mask.any():
                break
            rows = rows[row_mask]
            columns = columns[column_mask]
            partial_dots = partial_dots[np.ix_(row_mask, column_mask)]
        else:
            norms = np.outer(left_norms[rows], right_norms[columns])
            left_matches, right_matches = np.nonzero(
                left[rows] @ right[columns].T / norms >= threshold
            )
            yield rows[left_matches], columns[right_matches]


def _iter_projection_stages(
    vectors: np.ndarray, axes: np.ndarray, step: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the projected unit vectors ``step`` dimensions at a time, with the norm of the rest."""
    projected = (
        _l2_normalize(vectors) @ axes
        if len(axes) == vectors.shape[1]
        else _l2_normalize(vectors)
    )
    for start in range(0, projected.shape[1], step):
        yield projected[:, start : start + step], np.linalg.norm(
            projected[:, start + step :], axis=1
        )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix.

    Each row is scaled by a power of two to avoid overflow or underflow when squaring.
    """
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

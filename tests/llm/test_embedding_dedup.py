import math

import numpy as np
import pytest

from compsmith.llm.embedding_dedup import link_similar_vectors, principal_axes
from tests.llm.support import brute_force_components, as_multiset

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows, threshold):
    def is_valid(vector):
        return (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )

    def are_linked(i, j):
        (_, left, left_label), (_, right, right_label) = rows[i], rows[j]
        if (
            left_label is None
            or left_label != right_label
            or not (is_valid(left) and is_valid(right))
        ):
            return False
        return len(left) == len(right) and (
            math.sumprod(left, right) / math.hypot(*left) / math.hypot(*right)
            >= threshold
        )

    ids = [row[0] for row in rows]
    link_counts, components = brute_force_components(ids, are_linked)
    return zip(
        ids,
        link_counts,
        components,
        (vec_id == min_id for vec_id, min_id in zip(ids, components)),
    )


@pytest.mark.parametrize("block_size", [1024, 20])
def test_matches_brute_force_on_edge_cases(frame, block_size):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(12, 40))
    vectors = centroids[rng.integers(12, size=300)] + rng.normal(size=(300, 40)) * 0.28
    ids = rng.permutation(300).tolist()
    rows = [(n, vector, n % 5 // 4) for n, vector in zip(ids, vectors.tolist())]
    _, base_vector, label = rows[0]
    invalid_vectors = [
        None,
        [],
        [0.0] * 40,
        [None, *base_vector],
        [math.nan] * 40,
        [math.inf, *base_vector[1:]],
    ]
    rows += [(400 + n, vector, label) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(500 + n, base_vector, label) for n in range(50)] + [
        rows[1],
        (None, base_vector, label),
    ]
    rows += [
        (600, base_vector, None),
        (601, base_vector, None),
        (602, base_vector[:3], label),
        (603, base_vector[:3], label),
    ]
    rows += [
        (604, [x * 1e200 for x in base_vector], label),
        (ids[0], [None, *base_vector], label),
    ]

    result = link_similar_vectors(
        frame(rows, VECTORS_SCHEMA), label_column="label", block_size=block_size
    )
    actual = result.select("vec_id", "n_links", "component_id", "kept").collect()
    assert as_multiset(actual) == as_multiset(brute_force(rows, 0.93))


def test_chain_linked_across_batches_forms_one_component(frame):
    ids = np.random.default_rng(7).permutation(500).tolist()
    rows = [(n, [math.cos(i / 100), math.sin(i / 100)], 1) for i, n in enumerate(ids)]
    result = link_similar_vectors(
        frame(rows, VECTORS_SCHEMA), threshold=math.cos(0.015)
    )
    actual = result.select("vec_id", "n_links", "component_id").collect()
    endpoints = (ids[0], ids[-1])
    assert as_multiset(actual) == as_multiset(
        (n, 1 if n in endpoints else 2, 0) for n in ids
    )


def test_threshold_is_inclusive_and_labels_are_optional(frame):
    rows = [(1, [1.0, 0.0], 1), (2, [3.0, 4.0], 2), (3, [3.0, -4.001], 1)]
    result = link_similar_vectors(frame(rows, VECTORS_SCHEMA), threshold=0.6)
    assert as_multiset(result.select("vec_id", "component_id").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_first_principal_axis_follows_dominant_direction(frame):
    vectors = np.random.default_rng(6).normal(size=(200, 3)) * (0.1, 0.1, 9)
    axes = principal_axes(
        frame([(v,) for v in vectors.tolist()], "vector array<double>"), 3
    )
    assert np.allclose(axes.T @ axes, np.eye(3))
    assert abs(axes[2, 0]) > 0.99

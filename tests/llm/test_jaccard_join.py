import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from compsmith.llm.arrays import mix64
from compsmith.llm.jaccard_join import link_similar_documents
from compsmith.llm.links import connected_components
from compsmith.llm.partenum import PartEnum
from tests.llm.support import (
    ASCII_LOWER,
    apply_random_edits,
    brute_force_components,
    random_text,
    as_multiset,
    words_of,
)


def brute_force(rows, shingle_words, threshold):
    def build_shingles(text):
        words = words_of((text or "").translate(ASCII_LOWER))
        return {
            tuple(words[start : start + shingle_words])
            for start in range(max(1, len(words) - shingle_words + 1))
        }

    ids = [row[0] for row in rows]
    shingle_sets = [build_shingles(row[1]) - {()} for row in rows]

    def are_linked(i, j):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        return intersection_size > 0 and Fraction(
            intersection_size, union_size
        ) >= Fraction(str(threshold))

    return zip(ids, map(len, shingle_sets), *brute_force_components(ids, are_linked))


@pytest.mark.parametrize("length, threshold, block_size", [(3, 0.9, 512), (5, 0.8, 8)])
def test_matches_brute_force_on_edge_cases(frame, length, threshold, block_size):
    rng = random.Random(3)
    originals = [
        random_text(rng, size) for size in (1, 2, 4, 12, 30, 70, 150, 150, 400)
    ]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(220)
    ]
    chained_text = random_text(rng, 120)
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 1) for _ in range(40)
    ]
    long_text = random_text(rng, 40_000)
    texts += [long_text, apply_random_edits(rng, long_text, 200)]
    texts += [None, None, "", " \n", "A b", "a\tB ", "É", "é"]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -4))
    rows += [
        rows[7],
        rows[7],
        (3, originals[5]),
        (None, originals[6]),
        (None, "nameless words"),
    ]

    result = link_similar_documents(
        frame(rows), shingle_words=length, threshold=threshold, block_size=block_size
    ).select("doc_id", "n_shingles", "n_links", "component_id")
    assert as_multiset(result.collect()) == as_multiset(
        brute_force(rows, length, threshold)
    )


def test_threshold_is_inclusive_and_one_row_per_component_is_kept(frame):
    words = "a b c d e f g h i j".split()
    rows = [(5, " ".join(words)), (2, " ".join(words[:9])), (2, " ".join(words[:9]))]
    rows += [(1, " ".join(words[:8])), (8, None), (9, None)]
    result = link_similar_documents(frame(rows), shingle_words=1, threshold=0.9)
    assert as_multiset(result.select("doc_id", "component_id", "kept").collect()) == [
        (1, 1, True),
        (2, 2, False),
        (2, 2, True),
        (5, 2, False),
        (8, 8, True),
        (9, 9, True),
    ]


@settings(deadline=None, max_examples=400)
@given(
    threshold=st.sampled_from([0.5, 0.8, 0.9, 1.0]),
    shape=st.sampled_from([(1, 0), (2, 1), (3, 1), (5, 2)]),
    common=st.integers(1, 200),
    balance=st.floats(0, 1),
    seed=st.integers(0, 2**40),
)
def test_sets_at_threshold_share_a_signature(threshold, shape, common, balance, seed):
    union_size = int(common / Fraction(str(threshold)))
    left_only_size = int((union_size - common) * balance)
    elements = mix64(np.arange(union_size) + seed * 1000)
    left = elements[: left_only_size + common]
    right = elements[left_only_size:]
    row_indices = np.repeat([0, 1], [len(left), len(right)])
    signature_rows, hashes = PartEnum(threshold, *shape).signatures(
        row_indices, np.concatenate((left, right))
    )
    assert set(hashes[signature_rows == 0]) & set(hashes[signature_rows == 1])


def test_disjoint_sets_rarely_share_signatures():
    row_indices = np.repeat(np.arange(2000), 200)
    _, hashes = PartEnum(0.8).signatures(
        row_indices, mix64(np.arange(len(row_indices)))
    )
    assert len(hashes) - len(np.unique(hashes)) < 10


def test_connected_components_on_long_shuffled_path(frame):
    nodes = random.Random(4).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(91, 90)]
    roots = dict(
        connected_components(frame(edges, "key bigint, root bigint")).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | {91: 90}

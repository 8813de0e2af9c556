import numpy as np
import pytest

from compsmith.llm import vocabulary

BOUNDARY_VALUES = np.array([0, 1, 2**48 - 1, 2**48, 2**63, 2**64 - 1], np.uint64)


@pytest.mark.parametrize("bits", [10, 50, 64])
def test_hash_lookup_matches_sorted_array_search(bits):
    random_hashes = np.random.default_rng(1).integers(
        2**bits, size=4000, dtype=np.uint64
    )
    hashes = np.union1d(random_hashes[:2000], BOUNDARY_VALUES)
    query_hashes = np.concatenate((random_hashes, BOUNDARY_VALUES, BOUNDARY_VALUES - 2))
    vocab = vocabulary.concat_ranges(
        [vocabulary.pack_range(chunk) for chunk in np.array_split(hashes, 7)]
    )

    indices, found = vocabulary.find(vocab, query_hashes)

    assert list(indices) == list(np.searchsorted(hashes, query_hashes))
    assert list(found) == list(np.isin(query_hashes, hashes))
    assert list(vocabulary.hashes_at(vocab, np.arange(vocabulary.size(vocab)))) == list(
        hashes
    )


def test_lookup_in_empty_vocabulary_returns_no_matches():
    indices, found = vocabulary.find(vocabulary.concat_ranges([]), BOUNDARY_VALUES)
    assert not indices.any() and not found.any()

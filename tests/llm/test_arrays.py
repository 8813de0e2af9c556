"""The helpers that run inside tasks."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from compsmith.llm.arrays import chunk_slices, mix64
from compsmith.llm.bloom import OccurrenceFilters, filter_size_bytes
from compsmith.llm.multikey import bytes_to_symbols, multikey_quicksort
from compsmith.llm.words import split_words
from tests.llm.support import words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\0é \t\n\x0b\xa0", max_size=30), min_size=2, max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_are_split_at_ascii_white_space_and_hashed_by_content(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    spelled = words.spelled(np.arange(len(words.rows))).to_pylist()
    expected = [
        (row, word) for row, text in enumerate(texts[1:]) for word in words_of(text)
    ]
    assert list(zip(words.rows, spelled)) == expected
    assert (
        len(set(zip(spelled, words.hashes)))
        == len(set(spelled))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 40))
def test_chunks_cover_all_rows_in_order(texts, max_bytes):
    parts = [
        texts[part] for part in chunk_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(parts, []) == texts
    assert all(
        len("".join(filter(None, part[:-1])).encode()) < max_bytes for part in parts
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3), max_size=60
    )
)
def test_multikey_quicksort_orders_rows_and_measures_shared_prefixes(rows):
    strings = bytes_to_symbols(
        np.repeat(np.array(rows, np.uint8).reshape(-1, 3), 8, axis=1)
    )
    order, shared = multikey_quicksort(strings)
    expected = sorted(rows)
    assert [rows[row] for row in order] == expected
    assert list(shared) == [
        len(commonprefix(pair)) for pair in zip([[], *expected], expected)
    ]


def test_twice_seen_filter_misses_no_repeat_and_suspects_few_others():
    hashes = mix64(np.arange(60_000))
    filters = OccurrenceFilters(filter_size_bytes(len(hashes), 2))
    filters.see(np.concatenate((hashes[:30_000], hashes[:500])))
    filters.see(np.concatenate((hashes[30_000:], hashes[500:1000])))
    assert filters.once.holds(hashes).all()
    assert filters.twice.holds(hashes[:1000]).all()
    assert filters.twice.holds(hashes[1000:]).mean() < 0.01

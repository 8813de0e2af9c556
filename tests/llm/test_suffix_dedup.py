import random

import pytest

from compsmith.llm.suffix_dedup import drop_repeated_passages
from tests.llm.support import (
    apply_random_edits,
    random_text,
    brute_force_removed_spans,
    as_multiset,
)


def run_suffix_dedup(documents_df, **options):
    return as_multiset(
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in drop_repeated_passages(documents_df, **options).collect()
    )


def test_removes_50_byte_duplicate_but_keeps_49_byte_duplicate(frame):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, passage),
        (2, f"+{passage}-"),
        (3, passage[:49] + "!"),
        (4, passage[:20]),
    ]
    rows.append((5, passage[20:]))
    assert run_suffix_dedup(frame(rows).coalesce(1)) == [
        (1, [], passage.encode()),
        (2, [(1, 51)], b"+-"),
        *((doc_id, [], text.encode()) for doc_id, text in rows[2:]),
    ]


@pytest.mark.parametrize("bucket_size", [2**19, 200])
def test_matches_brute_force_on_edge_cases(frame, bucket_size):
    rng = random.Random(2)
    shared_passage = random_text(rng, 9)
    originals = [random_text(rng, 60) for _ in range(8)]
    rows = [
        (n, apply_random_edits(rng, rng.choice(originals), rng.randint(0, 6)))
        for n in range(-3, 80)
    ]
    rows += [
        (n, f"{random_text(rng, 4)} {shared_passage} {random_text(rng, 4)}")
        for n in range(100, 700)
    ]
    long_text = random_text(rng, 20_000)
    rows += [
        (800, long_text),
        (801, apply_random_edits(rng, long_text, 30)),
        (802, None),
        (803, ""),
    ]
    rows += [
        (810, "ab" * 400),
        (811, "ba" * 90),
        (812, "\0" * 70),
        (813, "x" + "\0" * 300),
    ]
    rows += [
        (None, originals[0]),
        (None, "n" * 60),
        (None, "n" * 60),
        rows[4],
        (1, random_text(rng, 30)),
    ]
    rng.shuffle(rows)
    actual = run_suffix_dedup(frame(rows), bucket_size=bucket_size)
    assert actual == as_multiset(brute_force_removed_spans(rows, 50))


@pytest.mark.parametrize("min_bytes", [1, 7, 19])
def test_custom_min_bytes_matches_brute_force_on_binary_alphabet(frame, min_bytes):
    rng = random.Random(min_bytes)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 300)))) for n in range(120)]
    actual = run_suffix_dedup(frame(rows), min_bytes=min_bytes, bucket_size=500)
    assert actual == as_multiset(brute_force_removed_spans(rows, min_bytes))


def test_handles_repeated_byte_run_longer_than_a_bucket(frame):
    rows = [(1, "z" * 200_000), (2, "y" + "z" * 150_000 + "y")]
    assert run_suffix_dedup(frame(rows)) == [
        (1, [], b"z" * 200_000),
        (2, [(1, 150_001)], b"yy"),
    ]

import random

import pytest

from compsmith.llm.bloom import MAX_FILTER_BYTES
from compsmith.llm.line_dedup import drop_repeated_lines
from tests.llm.support import ASCII_LOWER, random_text, rank, as_multiset

PARAMETRIZE_FILTER_SIZE = pytest.mark.parametrize(
    "max_filter_bytes", [MAX_FILTER_BYTES, 0]
)


def brute_force(rows):
    def normalize_line(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    min_rank_by_key = {}
    for doc_id, text in rows:
        for key in map(normalize_line, (text or "").split("\n")):
            min_rank_by_key[key] = min(
                min_rank_by_key.get(key, rank(None)), rank(doc_id)
            )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        drop_mask = [
            len(key) >= 10 and min_rank_by_key[key] < rank(doc_id)
            for key in map(normalize_line, lines)
        ]
        deduped_text = "\n".join(
            line for line, is_dropped in zip(lines, drop_mask) if not is_dropped
        )
        dropped_indices = [i for i, is_dropped in enumerate(drop_mask) if is_dropped]
        yield doc_id, deduped_text if dropped_indices else text, len(
            lines
        ), dropped_indices


def test_lines_are_trimmed_and_ascii_lowercased_for_comparison(frame):
    rows = [
        (
            2,
            "\t HELLO there \r\nÉÉÉÉÉÉÉÉÉÉ\n語語語語語語語語語\n\xa0hello there\nhello there",
        ),
        (1, "hello there\néééééééééé\n語語語語語語語語語\nhello there\n"),
    ]
    assert as_multiset(drop_repeated_lines(frame(rows)).collect()) == [
        (1, rows[1][1], 5, []),
        (2, "ÉÉÉÉÉÉÉÉÉÉ\n語語語語語語語語語\n\xa0hello there", 5, [0, 4]),
    ]


@PARAMETRIZE_FILTER_SIZE
def test_matches_brute_force_on_edge_cases(frame, max_filter_bytes):
    rng = random.Random(1)
    line_pool = [
        "",
        "short",
        "a line that is everywhere",
        *(random_text(rng, 2) for _ in range(400)),
    ]
    weights = [20, 20, 200] + [1] * 400
    rows = [
        (n, "\n".join(rng.choices(line_pool, weights, k=rng.randint(1, 6))))
        for n in range(-5, 300)
    ]
    long_text = "\n".join(f"line number {n}" for n in range(60_000))
    rows += [
        (400, None),
        (401, ""),
        (None, rows[9][1]),
        (None, "only without an id"),
        (None, None),
    ]
    rows += [(None, "only without an id"), rows[0], rows[50], (50, rows[70][1])]
    rows += [(500, long_text), (501, long_text[7:] + "\nits very own ending")]
    rng.shuffle(rows)
    result = drop_repeated_lines(frame(rows), max_filter_bytes=max_filter_bytes)
    assert as_multiset(result.collect()) == as_multiset(brute_force(rows))


@PARAMETRIZE_FILTER_SIZE
def test_corpus_of_short_lines_is_unchanged(frame, max_filter_bytes):
    result = drop_repeated_lines(
        frame([(1, "a\nb"), (2, "a")]), max_filter_bytes=max_filter_bytes
    )
    assert as_multiset(result.collect()) == [(1, "a\nb", 2, []), (2, "a", 1, [])]

import random
from itertools import combinations

import pytest

from compsmith.llm.decontamination import flag_contamination, seed_masks
from tests.llm.support import random_words, random_text, as_multiset

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contaminated_words(text, items):
    """Return the contaminated word positions by sliding each item's windows over the text."""
    words, positions = (text or "").split(), set()
    for item_words in (
        item.split() for _, item in items if item and len(item.split()) >= 8
    ):
        length = min(13, len(item_words))
        for window in (
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        ):
            for start in range(len(words) - length + 1):
                if sum(map(str.__eq__, window, words[start : start + length])) >= min(
                    11, length
                ):
                    positions.update(range(start, start + length))
    return sorted(positions)


@pytest.mark.parametrize("window, substitutions", [(8, 0), (12, 1), (13, 2), (20, 3)])
def test_seed_masks_tolerate_substitutions_at_any_position(window, substitutions):
    masks = seed_masks(window, substitutions)
    for substituted_positions in combinations(range(window), substitutions):
        assert any(set(mask).isdisjoint(substituted_positions) for mask in masks)


def test_matches_brute_force_on_edge_cases(frame):
    rng = random.Random(7)
    items = list(
        enumerate(random_text(rng, size) for size in (5, 8, 11, 12, 13, 14, 30))
    )
    rows = []
    for doc_id in range(120):
        passage = rng.choice(items)[1].split()[rng.choice([0, 0, 1, 9]) :]
        for pos in rng.sample(
            range(len(passage)), min(len(passage), rng.randint(0, 3))
        ):
            passage[pos] = "other"
        padding = [random_words(rng, rng.randint(0, 5)) for _ in range(2)]
        rows.append(
            (
                doc_id,
                " ".join(padding[0] + passage + padding[1] + passage * (doc_id % 2)),
            )
        )
    rows += [
        (200, None),
        (201, ""),
        (None, items[6][1]),
        rows[3],
        rows[4],
        (3, items[5][1]),
    ]
    items += [(20, None), (21, ""), items[6], (None, items[4][1])]

    actual = [
        (
            row.doc_id,
            row.contaminated,
            [pos for span in row.overlaps for pos in range(*span)],
        )
        for row in flag_contamination(frame(rows), frame(items, ITEMS_SCHEMA)).collect()
    ]
    expected = [
        (n, bool(positions := brute_force_contaminated_words(text, items)), positions)
        for n, text in rows
    ]
    assert as_multiset(actual) == as_multiset(expected)
    assert 30 < sum(row[1] for row in actual) < 100


def test_detects_passage_at_end_of_long_text_ignoring_case_and_punctuation(frame):
    item = "Which planet, of the eight in our system, has the most moons by far?"
    text = (
        random_text(random.Random(8), 100_000) + "\n" + item.upper().replace(",", " -")
    )
    items_df = frame([(4, item), (9, item)], ITEMS_SCHEMA)
    (row,) = flag_contamination(frame([(1, text)]), items_df).collect()
    assert (row.overlaps, row.item_ids) == ([(100_000, 100_014)], [4, 9])


def test_reports_every_item_containing_a_matched_window(frame):
    rng = random.Random(9)
    words = random_words(rng, 30)
    short_text = random_text(rng, 9)
    null_id_text = random_text(rng, 13)
    full_text, prefix, middle = (
        " ".join(part) for part in (words, words[:13], words[10:25])
    )
    items = [
        (1, full_text),
        (2, middle),
        (3, full_text),
        (4, short_text),
        (5, short_text),
        (None, null_id_text),
    ]
    edited_text = " ".join([*words[10:16], "other", *words[17:25]])
    rows = list(enumerate([full_text, prefix, edited_text, short_text, null_id_text]))
    result_df = flag_contamination(frame(rows), frame(items, ITEMS_SCHEMA)).filter(
        "contaminated"
    )
    item_ids_by_doc = dict(result_df.select("doc_id", "item_ids").collect())
    assert item_ids_by_doc == {0: [1, 2, 3], 1: [1, 3], 2: [1, 2, 3], 3: [4, 5], 4: []}


def test_empty_benchmark_flags_nothing(frame):
    result_df = flag_contamination(frame([(1, "word " * 20)]), frame([], ITEMS_SCHEMA))
    assert result_df.drop("text").collect() == [(1, False, [], [])]

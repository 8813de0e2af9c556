"""Generators for small test corpora, and brute-force reference implementations."""

import random
import re
import string
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_SYLLABLES = "ka lo mi ne ru sa ti vo ré ñu 語".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(
            rng, rng.randint(len(words) == 1, 1)
        )
    return " ".join(words)


def rank(doc_id):
    """Return a sort key that orders ids ascending, nulls last."""
    return float("inf") if doc_id is None else doc_id


def brute_force_components(ids, are_linked):
    """Return each row's degree and its connected component's smallest id, comparing all pairs.

    ``are_linked`` takes two row indices.
    """
    degrees = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if are_linked(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if right not in components[left]:
                merged = components[left] | components[right]
                for row in merged:
                    components[row] = merged
    return degrees, [
        min((ids[row] for row in component), key=rank) for component in components
    ]


def brute_force_removed_spans(rows, length):
    """Yield each row's id, removed spans and kept bytes, checking every ``length``-byte window."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_rank_by_substring = {}
    for doc_id, data in sorted(encoded, key=lambda row: rank(row[0])):
        for start in range(len(data) - length + 1):
            min_rank_by_substring.setdefault(data[start : start + length], rank(doc_id))
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_substring[data[start : start + length]] < rank(doc_id):
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def as_multiset(rows):
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)

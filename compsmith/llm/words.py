"""Vectorised word tokenization for a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from compsmith.llm.arrays import hash_ranges, strings_from_offsets, text_bytes

WHITESPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Words:
    """The words in a batch, in order, each with its row index, byte range in ``data`` and hash."""

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def openings(self, length: int) -> np.ndarray:
        """Return the start positions of all n-grams of ``length`` words within a single text."""
        end_rows = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the words at the given positions as strings."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        return strings_from_offsets(self.data, offsets).take(2 * positions)


def split_words(texts: pa.Array, separators: str = WHITESPACE) -> Words:
    """Split texts into words on runs of the ASCII ``separators``. Null texts have no words."""
    data, offsets = text_bytes(texts)
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators.encode("ascii"))] = False
    in_word = is_word_byte.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    return Words(data, rows, starts, ends, hash_ranges(data, starts, ends))


def split_normalized_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them on whitespace and ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), WHITESPACE + string.punctuation)

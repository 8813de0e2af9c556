"""Token counting for a unigram tokenizer, using a trie to reuse work across common prefixes.

Texts are split into *pre-tokens* at boundaries that no vocabulary piece can cross, so each
pre-token can be segmented independently. Each task inserts the distinct pre-tokens of many texts
into a trie and computes the Viterbi forward score once per node, that is, once per shared prefix.
The token count at a pre-token's terminal node is then reused for all of its occurrences.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from os.path import commonprefix
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from compsmith.llm.arrays import (
    chunk_slices,
    counts_to_offsets,
    strings_from_offsets,
    text_bytes,
    make_text_udf,
)
from compsmith.llm.keyed import KeyedTable
from compsmith.llm.shipping import broadcast_with_code

_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_TEXT_BYTES_PER_TRIE = 2**24

# A trie node lists its partial piece matches as (matched prefix, best score at the piece's start,
# token count at the piece's start). The last entry has an empty prefix and the node's own score.
_TrieNode = list[tuple[str, float, int]]


class UnigramVocabulary:
    """Vocabulary pieces and their log probabilities, with U+2581 representing a space.

    An out-of-vocabulary character is one token, or one per UTF-8 byte with ``byte_fallback``.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = True) -> None:
        self.scores = {
            piece.replace(_SPACE_MARKER, " "): score for piece, score in scores.items()
        }
        self._byte_fallback = byte_fallback
        self._unknown_score = min(self.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        prefixes = (
            piece[:end] for piece in self.scores for end in range(1, len(piece))
        )
        self._beginnings = dict.fromkeys(prefixes, -math.inf) | self.scores
        self._adjacent = np.zeros((256, 256), bool)
        self._adjacent[:, 0x80:0xC0] = True
        for data in map(str.encode, self.scores):
            self._adjacent[list(data[:-1]), list(data[1:])] = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the non-special pieces from a SentencePiece model file.

        Unigram models provide their own log probabilities. BPE models only rank pieces from common
        to rare, so probabilities are assigned by Zipf's law. The counts are then those of a unigram
        tokenizer with the same pieces, and only approximate the BPE counts.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(normal_ids))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        pieces = dict(zip(model.id_to_piece(normal_ids), scores.tolist()))
        return cls(pieces, byte_fallback=any(map(model.is_byte, piece_ids)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text, using a single trie for all texts."""
        pre_tokens, counts_per_text = zip(
            *(self._pre_tokens(texts[chunk]) for chunk in chunk_slices(texts))
        )
        encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary)
        token_counts = np.zeros(len(order), np.int32)
        sorted_pre_tokens = encoded.dictionary.take(order).to_numpy(
            zero_copy_only=False
        )
        token_counts[order.to_numpy()] = list(self._terminal_counts(sorted_pre_tokens))
        cumulative_counts = counts_to_offsets(token_counts[encoded.indices.to_numpy()])
        return np.diff(
            cumulative_counts[counts_to_offsets(np.concatenate(counts_per_text))]
        )

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order, and the number of pre-tokens per text."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return strings_from_offsets(data, boundaries), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def _terminal_counts(self, pre_tokens: Iterable[str]) -> Iterator[int]:
        """Insert sorted pre-tokens into a trie and yield the token count at each terminal node.

        Sorted input never revisits an earlier branch, so only the current path is stored.
        """
        path: list[_TrieNode] = [[("", 0.0, 0)]]
        previous = ""
        for pre_token in pre_tokens:
            prefix_len = len(commonprefix((previous, pre_token)))
            del path[prefix_len + 1 :]
            for character in pre_token[prefix_len:]:
                path.append(self._child(path[-1], character))
            previous = pre_token
            yield path[-1][-1][2]

    def _child(self, parent: _TrieNode, character: str) -> _TrieNode:
        best_score, best_count, node = -math.inf, 0, []
        for prefix, start_score, count in parent:
            prefix += character
            score = self._beginnings.get(prefix)
            if score is not None:
                node.append((prefix, start_score, count))
                if start_score + score > best_score:
                    best_score = start_score + score
                    best_count = count + 1
        if character not in self.scores:
            _, start_score, count = parent[-1]
            if start_score + self._unknown_score > best_score:
                best_score = start_score + self._unknown_score
                best_count = count + (
                    len(character.encode()) if self._byte_fallback else 1
                )
        node.append(("", best_score, best_count))
        return node


def count_tokens(
    documents: DataFrame,
    vocabulary: UnigramVocabulary,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the length of each text's most probable segmentation, without a shuffle.

    A space is prepended to the text, as in SentencePiece; no other normalisation is applied and no
    special tokens are added. Null and empty texts have zero tokens, and long texts are never
    truncated. Ties between segmentations are broken in favour of the longer last piece. Duplicate
    rows get the same count. See ``keyed`` for null ids, empty tables and column name conflicts.
    """
    table = KeyedTable(documents, id_column, text=text_column)
    vocabulary_bc = broadcast_with_code(documents.sparkSession, vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary_bc.value.count(texts))

    n_tokens = make_text_udf(count_batch, "bigint", _TEXT_BYTES_PER_TRIE)(col("text"))
    return table.restore(table.rows, n_tokens=n_tokens)

"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006). Similar sets always share a signature.

Sets are bucketed into size *bands*, and are also assigned to the next band if it could contain a
similar set. Within a band, the Jaccard threshold bounds the Hamming distance between similar sets.
The element domain is hashed into enough groups that at least one has at most ``tolerated``
differences, and each group is hashed into ``parts`` partitions. A signature covers a set's elements
in all but ``tolerated`` partitions of one group, so some choice of partitions excludes every
difference.

Slightly more groups are used than required, so that similar sets share several signatures. Each
set can then prune a corresponding number of its signatures covering the fewest elements, which
unrelated sets would otherwise share by chance.
"""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np

from compsmith.llm.arrays import expand_runs, mix64, counts_to_offsets

_SLACK_RATIO = 0.1
_MAX_SET_SIZE = 2**31


class PartEnum:
    """Signature scheme for a given Jaccard threshold.

    Increasing ``parts`` or ``tolerated`` produces more signatures and fewer false positives.
    """

    def __init__(self, threshold: float, parts: int = 3, tolerated: int = 1) -> None:
        if not (0.01 <= threshold <= 1 and 0 <= tolerated < parts):
            raise ValueError(
                "threshold must be from 0.01 to 1, and tolerated from 0 to parts - 1."
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self._parts, self._tolerated = parts, tolerated
        self._subsets = [
            list(subset) for subset in combinations(range(parts), parts - tolerated)
        ]
        upper_bounds = [1]
        while upper_bounds[-1] <= _MAX_SET_SIZE:
            upper_bounds.append(
                max(
                    math.floor((upper_bounds[-1] + 1) / self.threshold),
                    upper_bounds[-1] * 21 // 20,
                )
            )
        self._band_tops = np.array(upper_bounds)

    @property
    def signatures_per_element(self) -> float:
        """Approximate number of signatures per element for a large set."""
        upper_bound = self._band_tops[-2:-1]
        return float(
            2
            * len(self._subsets)
            * self._groups(upper_bound)[0]
            / upper_bound[0]
            / self.threshold
        )

    def are_similar(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, using exact integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * intersection_sizes >= numerator * (
            size_sums - intersection_sizes
        )

    def signatures(
        self, rows: np.ndarray, elements: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each signature's row index and hash, given sets as distinct (row, hash) pairs."""
        sizes = np.bincount(rows)
        bands = np.searchsorted(self._band_tops, sizes)
        in_next_band = self._largest_partner(sizes) > self._band_tops[bands]
        element_mask = in_next_band[rows]
        own_band_signatures = self._in_band(rows, elements, sizes, bands)
        next_band_signatures = self._in_band(
            rows[element_mask], elements[element_mask], sizes * in_next_band, bands + 1
        )
        signature_rows, hashes = map(
            np.concatenate, zip(own_band_signatures, next_band_signatures)
        )
        order = np.argsort(signature_rows, kind="stable")
        return signature_rows[order], hashes[order]

    def _in_band(
        self,
        rows: np.ndarray,
        elements: np.ndarray,
        sizes: np.ndarray,
        bands: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        upper_bounds = self._band_tops[bands]
        group_counts = self._groups(upper_bounds) * (sizes > 0)
        bucket_counts = group_counts * self._parts
        bucket_ids = counts_to_offsets(bucket_counts)[rows] + (
            (elements >> 34).view(np.int64) * bucket_counts[rows] >> 30
        )
        bucket_sums = np.zeros(bucket_counts.sum(), np.uint64)
        np.add.at(bucket_sums, bucket_ids, elements)
        content_hashes = self._over_subsets(bucket_sums)
        element_counts = self._over_subsets(
            np.bincount(bucket_ids, minlength=len(bucket_sums))
        )

        # Sorting by element count and slot orders signatures consistently across sets. Similar
        # sets share at least `min_shared` signatures, so the last shared one is not among the
        # first `min_shared - 1` of either set, and those can safely be pruned.
        signature_rows, slots = expand_runs(group_counts * len(self._subsets))
        min_shared = group_counts * (self._tolerated + 1) - self._most_differences(
            sizes, upper_bounds
        )
        order = np.argsort(signature_rows << 32 | element_counts, kind="stable")
        selected = order[slots >= min_shared[signature_rows] - 1]
        signature_rows = signature_rows[selected]
        return signature_rows, mix64(
            content_hashes[selected]
            + mix64(bands[signature_rows] << 40 | slots[selected])
        )

    def _over_subsets(self, bucket_values: np.ndarray) -> np.ndarray:
        partitions = bucket_values.reshape(-1, self._parts).T
        return np.column_stack(
            [partitions[subset].sum(axis=0) for subset in self._subsets]
        ).ravel()

    def _groups(self, upper_bounds: np.ndarray) -> np.ndarray:
        max_differences = self._most_differences(upper_bounds, upper_bounds) * (
            1 + _SLACK_RATIO
        )
        return np.ceil((max_differences + 1) / (self._tolerated + 1)).astype(np.int64)

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _most_differences(
        self, sizes: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the maximum Hamming distance to a similar set no larger than ``upper_bounds``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        size_sums = sizes + np.minimum(upper_bounds, self._largest_partner(sizes))
        return size_sums * (denominator - numerator) // (denominator + numerator)

"""Task-local shingle sets and PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Sets are grouped into size bands so that similar sets fall in the same or adjacent bands, and each
set generates signatures for its own band and the next. Within a band, the similarity threshold
bounds the Hamming distance between two sets. The shingle domain is partitioned into more than half
that many *parts* of three *cells* each, and every pair of cells in a part yields a signature: a
hash of the set's shingles in those cells. By the pigeonhole principle, some part contains at most
one difference, so one of its signatures matches.

Using more parts than strictly required guarantees that similar sets share several signatures. With
a guaranteed overlap of k, each set can drop its k - 1 most frequent signatures (prefix filtering).
These come from empty cells and boilerplate, and would otherwise pair unrelated sets.
"""

from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from braidlog.llm.arrays import (
    TextBuffer,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    hashes_to_buckets,
    segment_sums,
    window_hashes,
)

_CELLS_PER_PART = 3
_MAX_SET_SIZE = 2**31


class Sets(NamedTuple):
    """A ragged array of hashes: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "Sets":
        return Sets(
            self.values[mask], lengths_to_offsets(segment_sums(mask, self.offsets))
        )


def build_shingle_sets(texts: TextBuffer, shingle_size: int) -> Sets:
    """Return each text's sorted, distinct hashes of ``shingle_size`` consecutive lower-cased words.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    words = texts.words()
    word_counts = np.diff(words.offsets)
    hashes = texts.lowered().hashes(words.starts, words.ends)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    padded = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    window_counts = np.maximum(word_counts + padding - shingle_size + 1, 0)
    starts = concat_ranges(
        lengths_to_offsets(word_counts + padding)[:-1], window_counts
    )

    shingles = Sets(
        window_hashes(padded, starts, range(shingle_size)),
        lengths_to_offsets(window_counts),
    )
    for start, end in pairwise(shingles.offsets.tolist()):
        shingles.values[start:end].sort()
    return shingles.where(
        run_start_mask(shingles.values, parent_indices(shingles.offsets))
    )


class PartEnum:
    """The PartEnum signature scheme for a given Jaccard similarity threshold."""

    def __init__(self, similarity: Fraction):
        self._common = similarity.numerator
        self._all = similarity.denominator
        upper_bounds = [0]
        while len(upper_bounds) < 3 or upper_bounds[-2] < _MAX_SET_SIZE:
            # Allow wider bands than required, to limit the band count for thresholds near 1.
            upper_bounds.append(
                max(
                    self._largest_partner(upper_bounds[-1] + 1),
                    upper_bounds[-1] * 9 // 8,
                )
            )
        self._band_tops = np.array(upper_bounds)
        self._parts = self._differences(2 * self._band_tops) * 5 // 8 + 2

    def signatures(self, sets: Sets) -> Sets:
        """Return one signature list per set for its own band, then one per set for the next."""
        own_band, next_band = (
            self._in_bands(sets, bands) for bands in self._bands(sets.sizes)
        )
        sizes = np.concatenate([own_band.sizes, next_band.sizes])
        return Sets(
            np.concatenate([own_band.values, next_band.values]),
            lengths_to_offsets(sizes),
        )

    def rarest(self, sizes: np.ndarray, signatures: Sets, counts: np.ndarray) -> Sets:
        """Return enough of each set's rarest signatures to guarantee it matches every similar set.

        ``counts`` holds the frequency of each signature. Signatures that occur once are dropped.
        """
        shared = signatures.where(counts > 1)
        counts = counts[counts > 1]
        prefix_sizes = np.maximum(
            shared.sizes - self._least_agreement(sizes).ravel() + 1, 0
        )
        is_candidate = np.repeat(prefix_sizes > 0, shared.sizes)
        shared = shared.where(is_candidate)
        counts = counts[is_candidate]
        ranked = shared.values[
            np.lexsort((shared.values, counts, parent_indices(shared.offsets)))
        ]
        starts = shared.offsets[:-1].reshape(2, -1).T
        prefix_sizes = prefix_sizes.reshape(2, -1).T
        return Sets(
            ranked[concat_ranges(starts.ravel(), prefix_sizes.ravel())],
            lengths_to_offsets(prefix_sizes.sum(axis=1)),
        )

    def _bands(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._band_tops, sizes) + np.array([[0], [1]])

    def _largest_partner(self, sizes: np.ndarray | int) -> np.ndarray | int:
        return sizes * self._all // self._common

    def _differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given their total size."""
        return combined_sizes * (self._all - self._common) // (self._all + self._common)

    def _least_agreement(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures a set shares with any similar set.

        The first difference in a part changes two of its signatures; a second can change the third.
        """
        bands = self._bands(sizes)
        max_match_sizes = np.minimum(
            self._largest_partner(sizes), self._band_tops[bands]
        )
        part_counts = self._parts[bands]
        max_distances = self._differences(sizes + max_match_sizes)
        return (
            _CELLS_PER_PART * part_counts
            - max_distances
            - np.minimum(max_distances, part_counts)
        )

    def _in_bands(self, sets: Sets, bands: np.ndarray) -> Sets:
        sizes = sets.sizes
        cell_counts = np.where(sizes > 0, _CELLS_PER_PART * self._parts[bands], 0)
        offsets = lengths_to_offsets(cell_counts)
        # Cells are hash ranges, so each is a contiguous slice of the sorted set.
        cell_indices = np.repeat(offsets[:-1], sizes) + hashes_to_buckets(
            sets.values, np.repeat(cell_counts, sizes)
        )
        cell_sums = segment_sums(
            sets.values,
            lengths_to_offsets(np.bincount(cell_indices, minlength=offsets[-1])),
        )
        cell_ids = concat_ranges(bands << 32, cell_counts).astype(np.uint64)
        hashes_by_part = mix64(cell_sums + mix64(cell_ids)).reshape(-1, _CELLS_PER_PART)
        pair_hashes = [
            first + second for first, second in combinations(hashes_by_part.T, 2)
        ]
        return Sets(np.stack(pair_hashes, axis=1).ravel(), offsets)

"""Build per-block sparse suffix arrays, scan them for matches, and merge them.

Every window of ``min_bytes`` bytes selects one of the suffixes that start in it, based only on its
content (a minimizer; see Grabowski and Raniszewski, "Sampling the suffix array with minimizers").
Equal windows therefore select equal suffixes, and only about one suffix in 35 is sampled.

An array sorts the sampled suffixes lexicographically by their leading bytes. This sort key is
stored inline, so scans and merges do not read the texts. Only the earliest suffix per key is kept.
Each entry also stores the *span* covered by the windows that selected it, and a hash of that span.
Equal keys with equal spans are a *whole* match; otherwise they are a *partial* match of unknown
extent.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from braidlog.llm.arrays import (
    TextBuffer,
    coverage_mask,
    parent_indices_at,
    run_start_indices,
    run_start_mask,
    hashes_to_buckets,
    window_hashes,
)
from braidlog.llm.blocks import Block
from braidlog.llm.parcels import ShuffleRouter

MATCH_FIELDS = {"start": "u4", "length": "u2", "whole": "?"}

_SPAN_FIELDS = {"start": "u4", "length": "u2", "hash": "u8"}
_MATCH_DTYPE = np.dtype([("to", "u4"), *MATCH_FIELDS.items()])
_SORT_PREFIX_BYTES = 32
# Minimizer selection packs a 16-bit rank and a 16-bit offset into one integer, so it runs per tile.
_TILE_SIZE = 1 << 16
_RANK_FACTOR = 0x9E3779B97F4A7C15


class SuffixArrayLayout:
    """Defines which suffixes an index samples and how they are partitioned across shards."""

    def __init__(self, min_bytes: int, shards: int):
        if not 8 <= min_bytes <= _TILE_SIZE // 4:
            raise ValueError(f"min_bytes must lie between 8 and {_TILE_SIZE // 4}")
        self._min_bytes, self._shards = min_bytes, shards
        self._depth = min(_SORT_PREFIX_BYTES, max(8, min_bytes // 16 * 8))
        self.route = ShuffleRouter(
            shards, suffix=f"S{self._depth}", id="i8", block="u4", **_SPAN_FIELDS
        )

    def of_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's suffix array and the matches within the block."""
        texts = block.texts
        positions, starts, ends = self._elected(texts)
        if not len(positions):
            return np.empty(0, self.route.dtype), np.empty(0, _MATCH_DTYPE)
        hashes = texts.hashes(starts, ends)

        # Periodic text has a minimizer in every period, and each span duplicates the previous one.
        is_run_start = run_start_mask(hashes)
        periodic_matches = _matches(
            block.number, starts[~is_run_start], (ends - starts)[~is_run_start], True
        )
        positions = positions[is_run_start]
        starts = starts[is_run_start]
        ends = ends[is_run_start]

        sort_keys = sliding_window_view(texts.data, self._depth)[positions]
        shard_hashes = window_hashes(
            texts.eight_bytes(), positions, range(0, self._depth, 8)
        )
        entries = self.route.records(
            hashes_to_buckets(shard_hashes, self._shards),
            suffix=sort_keys.view(self.route.dtype["suffix"]).ravel(),
            id=block.ids[parent_indices_at(texts.offsets, starts)],
            block=block.number,
            start=starts,
            length=ends - starts,
            hash=hashes[is_run_start],
        )
        suffix_array, matches = sort_suffixes(entries)
        return suffix_array, np.concatenate([periodic_matches, matches])

    def _elected(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the minimizer positions and the start and end offsets of their spans."""
        byte_ngrams = texts.eight_bytes()
        candidates_per_window = self._min_bytes - self._depth + 1
        minimizers = np.zeros(len(byte_ngrams), np.int32)
        for tile_start in range(
            0,
            len(byte_ngrams) - candidates_per_window + 1,
            _TILE_SIZE - candidates_per_window + 1,
        ):
            ranks = (
                byte_ngrams[tile_start : tile_start + _TILE_SIZE] * _RANK_FACTOR >> 48
            ).astype(np.uint32)
            packed_ranks = ranks << 16 | np.arange(len(ranks), dtype=np.uint32)
            min_offsets = _sliding_minimum(packed_ranks, candidates_per_window) & 0xFFFF
            minimizers[tile_start : tile_start + len(min_offsets)] = (
                min_offsets + tile_start
            )

        tail_starts = np.maximum(
            texts.offsets[1:] - self._min_bytes + 1, texts.offsets[:-1]
        )
        minimizers[coverage_mask(len(minimizers), tail_starts, texts.offsets[1:])] = -1
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        valid_runs = np.flatnonzero(minimizers[run_starts] >= 0)
        return (
            minimizers[run_starts[valid_runs]],
            run_starts[valid_runs],
            run_starts[valid_runs + 1] + self._min_bytes - 1,
        )


def sort_suffixes(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate entries by suffix, returning the suffix array and the matches."""
    order = np.lexsort((entries["start"], entries["block"], entries["id"]))
    entries = entries.take(order[np.argsort(entries["suffix"][order], kind="stable")])
    run_starts = run_start_indices(entries["suffix"])
    is_duplicate = run_starts != np.arange(len(entries))
    return entries[~is_duplicate], _ties_to_matches(
        entries[is_duplicate], entries.take(run_starts[is_duplicate])
    )


def merge_scan(newer: np.ndarray, older: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``newer`` entries in ``older``, returning the unmatched entries and the matches."""
    if not len(older):
        return newer, np.empty(0, _MATCH_DTYPE)
    older_indices = np.minimum(
        np.searchsorted(older["suffix"], newer["suffix"]), len(older) - 1
    )
    is_duplicate = older["suffix"][older_indices] == newer["suffix"]
    return newer[~is_duplicate], _ties_to_matches(
        newer[is_duplicate], older.take(older_indices[is_duplicate])
    )


def merge(older: np.ndarray, newer: np.ndarray) -> np.ndarray:
    """Merge two sorted suffix arrays that have no suffix in common."""
    return np.insert(older, np.searchsorted(older["suffix"], newer["suffix"]), newer)


def _ties_to_matches(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Build span matches from pairs with equal keys. Partial matches flag both spans as candidates."""
    is_whole = later["hash"] == earlier["hash"]
    sides = ((later, is_whole), (earlier[~is_whole], False))
    return np.concatenate(
        [
            _matches(side["block"], side["start"], side["length"], flag)
            for side, flag in sides
        ]
    )


def _matches(
    block_ids: np.ndarray | int,
    starts: np.ndarray,
    lengths: np.ndarray,
    is_whole: np.ndarray | bool,
) -> np.ndarray:
    matches = np.empty(len(starts), _MATCH_DTYPE)
    for name, values in zip(
        _MATCH_DTYPE.names, (block_ids, starts, lengths, is_whole), strict=True
    ):
        matches[name] = values
    return matches


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum by doubling the window up to ``window_size``."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values

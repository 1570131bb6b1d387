"""Cross-document passage deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences yield every residue. For
any two positions, there is therefore a small shift that moves both onto cover positions. Only the
windows at cover positions (anchors) need to be hashed and counted: two copies of a long passage
always share an anchor at the same offset within the passage. Shared anchors are then extended to
the full windows that contain them.
"""

from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog.llm.arrays import (
    Spans,
    coverage_mask,
    parent_indices_at,
    concat_ranges,
    window_hashes,
)
from braidlog.llm.blocks import BLOCK_BYTES, Block, BlockedDocuments
from braidlog.llm.frames import unnest_row
from braidlog.llm.repeats import (
    ApproximateHashCounter,
    HashedWindows,
    remove_duplicate_windows,
)

_MAX_SEARCH_PERIOD = 31


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared against the original input, without
    normalization. Duplicate words and their trailing whitespace are removed from ``text``; the rest
    is unchanged, and null text stays null. Adds ``n_words`` and ``n_removed``. Rows with the same
    id are not deduplicated against each other, and null ids sort last. Each text is processed in
    full by a single task, regardless of its length.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    blocks = BlockedDocuments.of(docs, block_bytes)
    processor = _AnchorProcessor(window, ApproximateHashCounter(blocks.count))
    deduplicated = remove_duplicate_windows(
        blocks,
        processor.census.take(blocks, processor.hashes),
        processor.extended,
        processor.cut,
        "kept binary, n_words long, n_removed long",
        within_documents=False,
    )
    text = F.when(F.isnotnull("row.text"), F.col("kept").cast("string"))
    return unnest_row(deduplicated, "n_words", "n_removed", text=text)


def build_difference_cover(period: int) -> list[int]:
    """Return residues whose differences yield every residue modulo ``period``.

    The cover is minimal for small periods, and otherwise has about 2 * sqrt(period) elements.
    """
    if period <= _MAX_SEARCH_PERIOD:
        for size in range(period - 1):
            for extra_residues in combinations(range(2, period), size):
                cover = [0, 1, *extra_residues]
                if len({(a - b) % period for a in cover for b in cover}) == period:
                    return cover
    step = isqrt(period - 1) + 1
    return sorted(
        {
            *range(step),
            *(position % period for position in range(step, period + step, step)),
        }
    )


class _AnchorProcessor:
    """Per-block deduplication steps run by tasks. Positions are word indices within the block."""

    def __init__(self, window: int, hash_counter: ApproximateHashCounter):
        self.census = hash_counter
        self._window = window
        # The shift is less than the period, and the shifted anchor must still fit in the window.
        self._period = (window + 1) // 2
        self._anchor_words = window - self._period + 1
        self._cover = np.array(build_difference_cover(self._period))

    def hashes(self, block: Block) -> np.ndarray:
        words = block.texts.words()
        return self._anchors(words, block.texts.hashes(words.starts, words.ends))[1]

    def extended(self, block: Block, counts: pa.Table) -> HashedWindows:
        """Return every window that contains a shared anchor and fits within its document."""
        words = block.texts.words()
        word_hashes = block.texts.hashes(words.starts, words.ends)
        positions, hashes = self._anchors(words, word_hashes)
        shared_anchors = positions[self.census.counts(hashes, counts) > 1]

        doc_indices = parent_indices_at(words.offsets, shared_anchors)
        min_starts = np.maximum(
            shared_anchors + self._anchor_words - self._window,
            words.offsets[doc_indices],
        )
        max_starts = np.minimum(
            shared_anchors, words.offsets[doc_indices + 1] - self._window
        )
        starts = np.flatnonzero(
            coverage_mask(
                len(word_hashes), min_starts, np.maximum(max_starts + 1, min_starts)
            )
        )
        return HashedWindows(
            starts,
            block.ids[parent_indices_at(words.offsets, starts)],
            *(
                window_hashes(word_hashes, starts, range(self._window), seed)
                for seed in (1, 2)
            ),
        )

    def cut(
        self, block: Block, _counts: pa.Table, duplicate_starts: np.ndarray
    ) -> pa.Table:
        texts, words = block.texts, block.texts.words()
        positions = np.flatnonzero(
            coverage_mask(
                len(words.starts), duplicate_starts, duplicate_starts + self._window
            )
        )
        text_ends = texts.offsets[parent_indices_at(words.offsets, positions) + 1]
        ends = np.minimum(
            np.append(words.starts, len(texts.data))[positions + 1], text_ends
        )
        removed = Spans(
            words.starts[positions], ends, np.searchsorted(positions, words.offsets)
        )
        return block.rows_with(
            kept=texts.without(removed).to_arrow(),
            n_words=np.diff(words.offsets),
            n_removed=np.diff(removed.offsets),
        )

    def _anchors(
        self, words: Spans, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor positions and hashes, with the cover aligned to each document's start."""
        first_positions = words.offsets[:-1, None] + self._cover
        max_shifts = words.offsets[1:, None] - self._anchor_words - first_positions
        counts = np.maximum(max_shifts // self._period + 1, 0)
        positions = concat_ranges(first_positions.ravel(), counts.ravel(), self._period)
        return positions, window_hashes(
            word_hashes, positions, range(self._anchor_words)
        )

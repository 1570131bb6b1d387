"""Count hashes across blocks and deduplicate windows by first occurrence.

Hashes are partitioned into as many buckets as there are blocks. Each block sends every distinct
hash once and receives results only for duplicated hashes.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog.llm.arrays import (
    index_in,
    run_start_indices,
    run_start_mask,
    hashes_to_buckets,
)
from braidlog.llm.blocks import Block, BlockedDocuments
from braidlog.llm.parcels import MESSAGE_SCHEMA, ShuffleRouter, apply_per_target


class ApproximateHashCounter:
    """Counts hash occurrences across all blocks.

    Only the bucket id and the low 32 bits of a hash are shuffled, so collisions overcount about
    one hash in ten thousand. Counts are never too low, and equal hashes always get equal counts.
    """

    def __init__(self, num_blocks: int):
        self._buckets = num_blocks
        self._out = ShuffleRouter(num_blocks, key="u4", count="u4", block="u4")
        self._back = ShuffleRouter(num_blocks, key="u8", count="i8")

    def take(
        self, blocks: BlockedDocuments, get_hashes: Callable[[Block], np.ndarray]
    ) -> DataFrame:
        """Aggregate hash counts and return messages for each block to pass to :meth:`counts`."""
        partial_counts_df = blocks.apply(
            lambda block: self._report(block.number, get_hashes(block)), MESSAGE_SCHEMA
        )
        return self._back.carry(
            apply_per_target(self._out.carry(partial_counts_df), self._add_up)
        )

    def counts(self, hashes: np.ndarray, messages: pa.Table) -> np.ndarray:
        duplicates = self._back.receive(messages)
        return np.append(duplicates["count"], 1)[
            index_in(self._shortened(hashes), duplicates["key"])
        ]

    def _shortened(self, hashes: np.ndarray) -> np.ndarray:
        return (
            hashes_to_buckets(hashes, self._buckets).astype(np.uint64) << 32
            | hashes & 0xFFFFFFFF
        )

    def _report(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        keys, counts = np.unique(self._shortened(hashes), return_counts=True)
        partial_counts = self._out.records(
            keys >> 32, key=keys, count=counts, block=block_id
        )
        return self._out.send(block_id, partial_counts)

    def _add_up(self, bucket_id: int, messages: pa.Table) -> pa.Table:
        partial_counts = self._out.receive(messages)
        _, group_ids = np.unique(partial_counts["key"], return_inverse=True)
        totals = np.bincount(group_ids, partial_counts["count"])[group_ids]
        partial_counts = partial_counts[totals > 1]
        totals = totals[totals > 1]
        keys = partial_counts["key"].astype(np.uint64) | bucket_id << 32
        return self._back.send(
            bucket_id,
            self._back.records(partial_counts["block"], key=keys, count=totals),
        )


class HashedWindows(NamedTuple):
    """A block's windows in position order, each with its document id and two independent hashes.

    ``spread`` selects the bucket, and ``key`` distinguishes the few million windows within it.
    """

    places: np.ndarray
    ids: np.ndarray
    spread: np.ndarray
    key: np.ndarray


def remove_duplicate_windows(
    blocks: BlockedDocuments,
    hints_df: DataFrame,
    get_candidates: Callable[[Block, pa.Table], HashedWindows],
    remove_windows: Callable[[Block, pa.Table, np.ndarray], pa.Table],
    result_schema: str,
    *,
    within_documents: bool,
) -> DataFrame:
    """Find candidate windows with an earlier occurrence in any block and call ``remove_windows``.

    Both callbacks receive a block and its rows of ``hints_df``; ``remove_windows`` also receives
    the duplicates' positions. An occurrence is earlier if it has a smaller document id or, with
    ``within_documents``, the same id and a smaller position. Each window is compared only with its
    first occurrence, so the cost is linear regardless of the number of duplicates.
    """
    num_buckets = blocks.count
    bucket_router = ShuffleRouter(num_buckets, key="u8", id="i8", block="u4")
    block_router = ShuffleRouter(num_buckets, key="u8")

    def emit_candidates(block, hints):
        windows = get_candidates(block, hints)
        keys, first_indices = np.unique(windows.key, return_index=True)
        bucket_ids = hashes_to_buckets(windows.spread[first_indices], num_buckets)
        return bucket_router.send(
            block.number,
            bucket_router.records(
                bucket_ids, key=keys, id=windows.ids[first_indices], block=block.number
            ),
        )

    def find_duplicates(bucket_id, messages):
        candidates = bucket_router.receive(messages)
        candidates = candidates.take(
            np.lexsort((candidates["block"], candidates["id"], candidates["key"]))
        )
        if within_documents:
            duplicates = candidates[~run_start_mask(candidates["key"])]
        else:
            duplicates = candidates[
                candidates["id"]
                > candidates["id"][run_start_indices(candidates["key"])]
            ]
        return block_router.send(
            bucket_id, block_router.records(duplicates["block"], key=duplicates["key"])
        )

    def deduplicate_block(block, messages):
        hints = messages.filter(messages["is_hint"])
        duplicates = block_router.receive(
            messages.filter(pc.invert(messages["is_hint"]))
        )
        windows = get_candidates(block, hints)
        _, first_indices, group_ids = np.unique(
            windows.key, return_index=True, return_inverse=True
        )
        ranks = windows.places if within_documents else windows.ids
        is_duplicate = (ranks > ranks[first_indices][group_ids]) | (
            index_in(windows.key, duplicates["key"]) >= 0
        )
        return remove_windows(block, hints, windows.places[is_duplicate])

    candidates_df = bucket_router.carry(
        blocks.apply_with(hints_df, emit_candidates, MESSAGE_SCHEMA)
    )
    duplicates_df = block_router.carry(apply_per_target(candidates_df, find_duplicates))
    messages_df = hints_df.withColumn("is_hint", F.lit(True)).unionByName(
        duplicates_df.withColumn("is_hint", F.lit(False))
    )
    return blocks.apply_with(
        messages_df, deduplicate_block, blocks.schema_with(result_schema)
    )

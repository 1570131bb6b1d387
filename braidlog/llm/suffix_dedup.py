"""Exact substring deduplication using a log-structured index of suffix arrays.

A suffix array is built for each new batch of documents and merge-scanned against the existing
levels to find matches. Levels with the same batch count are then merged, like carries in a binary
counter: after n batches, log2(n) + 1 bounds both the number of levels and the rewrites per entry.

All levels are sharded identically by the leading bytes of each suffix, so one task scans and merges
one shard. Levels are stored as Parquet tables in the shared checkpoint folder.
"""

from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog.llm.arrays import (
    coverage_mask,
    to_list_array,
    parent_indices,
    parent_indices_at,
    iter_slices,
    window_hashes,
)
from braidlog.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedDocuments,
    document_key_columns,
)
from braidlog.llm.frames import short_lived_shuffles, unnest_row
from braidlog.llm.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRouter,
    apply_per_target,
    compress_records,
    build_message_table,
)
from braidlog.llm.repeats import HashedWindows, remove_duplicate_windows
from braidlog.llm.suffix_arrays import (
    MATCH_FIELDS,
    SuffixArrayLayout,
    merge,
    merge_scan,
    sort_suffixes,
)
from braidlog.sources.folder import TempFolder
from braidlog.sources.scratch import staged_folder

# For index level rows, `part` is the level's batch count. The other partition values are:
_NEW_SUFFIXES, _MATCHES = 0, -1
_PART_SCHEMA = f"{MESSAGE_SCHEMA}, part long"
_PAGE_ENTRIES = 4096


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    batches: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate substrings from ``docs``; see :meth:`SuffixIndex.cut`.

    Documents are indexed in id order in roughly equal ``batches``, whose count does not affect the result.
    """
    doc_id = F.col("doc_id").cast("long")
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = sorted(
        set(docs.agg(F.percentile_approx(doc_id, quantiles)).first()[0] or [])
    )[:-1]
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(
        total_bytes // block_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )

    index = SuffixIndex(shards, min_bytes, block_bytes)
    for lower, upper in pairwise([None, *bounds, None]):
        above_lower = F.lit(True) if lower is None else doc_id > lower
        index.add(
            docs.where(
                above_lower | doc_id.isNull()
                if upper is None
                else above_lower & (doc_id <= upper)
            )
        )
    index.close()
    return index.cut()


class _IndexLevel(NamedTuple):
    batches: int
    pages: DataFrame
    folder: TempFolder

    def discard(self) -> None:
        self.folder.discard(f"part={self.batches}")


class SuffixIndex:
    """An incremental index of documents, their suffix arrays and the matches between them.

    Use one shard for every few megabytes of text expected in the final index.
    """

    def __init__(
        self, shards: int, min_bytes: int = 100, block_bytes: int = BLOCK_BYTES
    ):
        self._arrays = SuffixArrayLayout(min_bytes, shards)
        self._min_bytes = min_bytes
        self._block_bytes = block_bytes
        self._levels: list[_IndexLevel] = []
        self._batches: list[BlockedDocuments] = []
        self._matches: list[DataFrame] = []
        self._last_id: int | None = None

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level.batches for level in self._levels]

    def add(self, docs: DataFrame) -> None:
        """Index a batch whose ids must all be greater than those of previous batches.

        Reads only the new texts and the index levels, never previously indexed texts.
        """
        if self._batches and not self._levels:
            raise ValueError("The index is closed")
        min_id, max_id = docs.agg(
            F.min(document_key_columns()["id"]), F.max(document_key_columns()["id"])
        ).first()
        if None not in (min_id, self._last_id) and min_id <= self._last_id:
            raise ValueError(
                f"doc_id {min_id} does not come after the documents in the index"
            )
        blocks = BlockedDocuments.of(
            docs, self._block_bytes, self._batches[-1].count if self._batches else 0
        )
        to_blocks = ShuffleRouter(blocks.count, **MATCH_FIELDS)
        merged_size = 1
        while merged_size in self.level_sizes:
            merged_size *= 2

        with short_lived_shuffles(docs.sparkSession):
            indexed, batch_folder = _stored(
                blocks.apply(
                    partial(_index_block, self._arrays, to_blocks), _PART_SCHEMA
                )
            )
            new_suffixes = self._arrays.route.carry(
                _select_part(indexed, _NEW_SUFFIXES)
            )
            arrays = [new_suffixes.withColumn("part", F.lit(_NEW_SUFFIXES))]
            arrays += [level.pages for level in self._levels]
            scan_shard = partial(
                _scan_and_merge, self._arrays, to_blocks, self.level_sizes, merged_size
            )
            scanned, level_folder = _stored(
                apply_per_target(
                    reduce(DataFrame.union, arrays), scan_shard, _PART_SCHEMA
                )
            )

        batch_folder.discard(f"part={_NEW_SUFFIXES}")
        while self._levels and self._levels[-1].batches < merged_size:
            self._levels.pop().discard()
        self._levels.append(
            _IndexLevel(
                merged_size, scanned.where(f"part = {merged_size}"), level_folder
            )
        )
        self._matches += [
            to_blocks.carry(_select_part(df, _MATCHES)) for df in (indexed, scanned)
        ]
        self._batches.append(blocks)
        self._last_id = self._last_id if max_id is None else max_id

    def close(self) -> None:
        """Delete the index levels after the last batch is added. :meth:`cut` needs only the matches."""
        while self._levels:
            self._levels.pop().discard()

    def cut(self) -> DataFrame:
        """Return all documents, removing every substring of ``min_bytes`` that also occurs earlier.

        An occurrence is earlier if it has a smaller ``doc_id`` or a smaller offset in the same text.
        Matches are evaluated on the original input and may overlap. ``text`` is replaced by ``kept``
        (binary, since a removal may split a character) and ``removed`` (maximal removed byte ranges,
        as ``start`` and ``end``). Duplicate rows count as one document. Null ids sort last, and
        distinct texts with the same id are ordered by hash. A long text is never split across tasks.
        """
        if not self._batches:
            raise ValueError("No batch has been added")
        blocks = BlockedDocuments.union(self._batches)
        route = ShuffleRouter(blocks.count, **MATCH_FIELDS)
        deduplicated = remove_duplicate_windows(
            blocks,
            reduce(DataFrame.union, self._matches),
            partial(_get_partial_match_windows, route, self._min_bytes),
            partial(_remove_block_repeats, route, self._min_bytes),
            "kept binary, removed array<struct<start: long, end: long>>",
            within_documents=True,
        )
        return unnest_row(deduplicated, "kept", "removed").drop("text")


def _stored(df: DataFrame) -> tuple[DataFrame, TempFolder]:
    with staged_folder(df.sparkSession) as folder:
        return folder.write(df, partition_by="part"), folder


def _select_part(df: DataFrame, part: int) -> DataFrame:
    return df.where(F.col("part") == part).drop("part")


def _concat_parts(parts: dict[int, pa.Table]) -> pa.Table:
    return pa.concat_tables(
        table.append_column("part", pa.repeat(part, len(table)))
        for part, table in parts.items()
    )


def _index_block(
    arrays: SuffixArrayLayout, to_blocks: ShuffleRouter, block: Block
) -> pa.Table:
    suffix_array, matches = arrays.of_block(block)
    suffixes = arrays.route.send(block.number, suffix_array)
    return _concat_parts(
        {_NEW_SUFFIXES: suffixes, _MATCHES: to_blocks.send(block.number, matches)}
    )


def _scan_and_merge(
    arrays: SuffixArrayLayout,
    to_blocks: ShuffleRouter,
    level_sizes: list[int],
    merged_size: int,
    shard: int,
    rows: pa.Table,
) -> pa.Table:
    """Scan one shard of the batch against each level, then merge in levels smaller than ``merged_size``."""

    def read_part(part):
        return arrays.route.receive(
            rows.filter(pc.field("part") == part).sort_by("lane")
        )

    suffix_array, batch_matches = sort_suffixes(read_part(_NEW_SUFFIXES))
    levels = {size: read_part(size) for size in level_sizes}
    matches = [batch_matches]
    for level in levels.values():
        suffix_array, level_matches = merge_scan(suffix_array, level)
        matches.append(level_matches)
    for size in sorted(size for size in levels if size < merged_size):
        suffix_array = merge(levels[size], suffix_array)

    pages = [
        compress_records(suffix_array[page])
        for page in iter_slices(len(suffix_array), _PAGE_ENTRIES)
    ]
    return _concat_parts(
        {
            merged_size: build_message_table(
                [shard] * len(pages), range(len(pages)), pages
            ),
            # Deduplicate so the first occurrence of a common phrase gets one match, not one per duplicate.
            _MATCHES: to_blocks.send(
                shard, _deduplicate_matches(np.concatenate(matches))
            ),
        }
    )


def _deduplicate_matches(matches: np.ndarray) -> np.ndarray:
    span_keys = matches["to"].astype(np.uint64) << 32 | matches["start"]
    return matches.take(
        np.unique(span_keys * 2 + matches["whole"], return_index=True)[1]
    )


def _get_partial_match_windows(
    route: ShuffleRouter, min_bytes: int, block: Block, parcels: pa.Table
) -> HashedWindows:
    """Hash the windows in partial matches, used to find the exact byte boundaries of duplicates."""
    starts, ends = _get_match_spans(route.receive(parcels), whole=False)
    positions = np.flatnonzero(
        coverage_mask(len(block.texts.data), starts, ends - min_bytes + 1)
    )
    words = block.texts.eight_bytes()
    word_offsets = [*range(0, min_bytes - 8, 8), min_bytes - 8]
    ids = block.ids[parent_indices_at(block.texts.offsets, positions)]
    return HashedWindows(
        positions,
        ids,
        *(window_hashes(words, positions, word_offsets, seed) for seed in (1, 2)),
    )


def _remove_block_repeats(
    route: ShuffleRouter,
    min_bytes: int,
    block: Block,
    parcels: pa.Table,
    repeated: np.ndarray,
) -> pa.Table:
    texts = block.texts
    starts, ends = _get_match_spans(route.receive(parcels), whole=True)
    starts = np.append(starts, repeated)
    ends = np.append(ends, repeated + min_bytes)
    runs = texts.runs(coverage_mask(len(texts.data), starts, ends))
    doc_offsets = texts.offsets[parent_indices(runs.offsets)]
    bounds = [runs.starts - doc_offsets, runs.ends - doc_offsets]
    return block.rows_with(
        kept=texts.without(runs).to_arrow(),
        removed=to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), runs.offsets
        ),
    )


def _get_match_spans(
    matches: np.ndarray, *, whole: bool
) -> tuple[np.ndarray, np.ndarray]:
    matches = matches[matches["whole"] == whole]
    starts = matches["start"].astype(np.int64)
    return starts, starts + matches["length"]

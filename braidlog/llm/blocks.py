"""Hash-partition documents into blocks of a few megabytes, so results can be routed by block.

Comparing all documents takes several passes over their texts. Block numbers are stable across
passes, so all passes of a job reuse a single shuffle of the texts. Each block can also pre-aggregate
its output, so a hot key is emitted only once per block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from braidlog.llm.arrays import TextBuffer, run_start_mask
from braidlog.llm.frames import nest_row, text_or_empty

BLOCK_BYTES = 4 << 20
MAX_ID = 2**63 - 1

_ROW_BYTES = 64


def document_key_columns() -> dict[str, Column]:
    """Return the keys that identify and sort documents: ``id`` (nulls last), then a row hash."""
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return {
        "id": non_null_id,
        "tiebreak": F.shiftrightunsigned(F.xxhash64(non_null_id, text_or_empty()), 1),
    }


class Block:
    """The sorted, deduplicated documents of one block, used inside a task."""

    def __init__(self, number: int, rows: pa.Table):
        rows = rows.sort_by([("id", "ascending"), ("tiebreak", "ascending")])
        ids = rows["id"].to_numpy()
        tiebreaks = rows["tiebreak"].to_numpy()
        distinct_mask = run_start_mask(ids, tiebreaks)
        self.number = number
        self.ids = ids[distinct_mask]
        self.tiebreaks = tiebreaks[distinct_mask]
        self.texts = TextBuffer.of(rows["bytes"].filter(distinct_mask))
        self._boxes = rows["row"]
        self._document_of_row = np.cumsum(distinct_mask) - 1

    def rows_with(self, **results: pa.Array | np.ndarray) -> pa.Table:
        """Attach the per-document results to every input row, including duplicates."""
        return (
            pa.table(results)
            .take(self._document_of_row)
            .add_column(0, "row", self._boxes)
        )


@dataclass(frozen=True)
class BlockedDocuments:
    """A DataFrame of documents, each assigned a block number below ``count``."""

    frame: DataFrame
    count: int

    @classmethod
    def of(
        cls, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES, first_block: int = 0
    ) -> BlockedDocuments:
        """Compute the total size and hash-partition into blocks numbered from ``first_block``.

        For rows with the same id, block numbers are non-decreasing in ``tiebreak``.
        """
        keyed_df = nest_row(
            docs_df, **document_key_columns(), bytes=text_or_empty().cast("binary")
        )
        total_bytes = (
            keyed_df.agg(F.sum(F.length("bytes") + _ROW_BYTES)).first()[0] or 0
        )
        num_blocks = max(
            -(-total_bytes // block_bytes),
            docs_df.sparkSession.sparkContext.defaultParallelism,
        )
        block = first_block + F.shiftright(
            F.shiftright("tiebreak", 32) * num_blocks, 31
        )
        # Shuffle the text only once, as bytes. The nested row only records whether it was null.
        row_without_text = F.col("row").withField(
            "text", F.when(F.isnotnull("row.text"), "")
        )
        return cls(
            keyed_df.withColumns({"row": row_without_text, "block": block}),
            first_block + num_blocks,
        )

    @classmethod
    def union(cls, parts: list[BlockedDocuments]) -> BlockedDocuments:
        union_df = reduce(DataFrame.unionByName, (part.frame for part in parts))
        return cls(union_df, max(part.count for part in parts))

    def apply(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        return self.frame.groupBy("block").applyInArrow(
            lambda key, rows: func(Block(key[0].as_py(), rows)), schema
        )

    def apply_with(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup blocks with ``messages_df`` on its ``to`` column and apply ``func`` to each."""
        cogrouped = self.frame.groupBy("block").cogroup(messages_df.groupBy("to"))
        return cogrouped.applyInArrow(
            lambda key, rows, messages: func(Block(key[0].as_py(), rows), messages),
            schema,
        )

    def schema_with(self, result_ddl: str) -> StructType:
        """Return the output schema of :meth:`Block.rows_with`."""
        return StructType([self.frame.schema["row"], *StructType.fromDDL(result_ddl)])

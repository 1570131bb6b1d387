"""Deduplicate streams in which a row can arrive any number of times."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_rows(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return one row for each distinct combination of ``key_cols``.

    On a stream, ``dropDuplicates`` sends all duplicates of a row to the same task. To limit skew,
    each Arrow batch is deduplicated first, so only one duplicate in thousands reaches the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_rows = keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    pre_deduplicated = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_deduplicated.dropDuplicates(key_cols)

"""Parquet tables with idempotent micro-batch writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from braidlog import settings
from braidlog.sources.folder import Folder, TempFolder, Schema, read_parquet


def skip_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, as stateful queries commit state only when read."""
    batch_df.write.format("noop").mode("append").save()


class BatchTable:
    """A table with one folder per batch, where each batch appends rows or replaces the table.

    Each batch is committed atomically, and batches that are already committed are skipped.
    """

    def __init__(self, folder: Folder, schema: Schema):
        self.folder = folder
        self.schema = schema
        self._written: dict[int, TempFolder] = {}

    def append(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append ``df`` as batch ``batch_no``, which defaults to the next batch."""
        live_batches = self.live_batches()
        if batch_no is None:
            batch_no = max(live_batches, default=-1) + 1
        self._store(
            df, batch_no, live_batches, first_live=min(live_batches, default=batch_no)
        )

    def replace(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Replace the table with ``df`` as batch ``batch_no``, which defaults to the next batch."""
        live_batches = self.live_batches()
        if batch_no is None:
            batch_no = max(live_batches, default=-1) + 1
        self._store(df, batch_no, live_batches, first_live=batch_no)
        # Retain the previous version for readers that are still using it.
        for expired_batch_no in [
            n for n in self._written if live_batches and n < live_batches[0]
        ]:
            self._written.pop(expired_batch_no).discard()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        paths = [self.folder / batch_no for batch_no in self.live_batches()]
        return read_parquet(self.folder.spark, self.schema, paths)

    def live_batches(self) -> list[int]:
        """Return the batch numbers in the current snapshot: the last replace and later appends."""
        batch_numbers = self.folder.numbers()
        if not batch_numbers:
            return []
        first_live = (self.folder / batch_numbers[-1]).read_note("first_live")
        return [batch_no for batch_no in batch_numbers if batch_no >= first_live]

    def _store(
        self, df: DataFrame, batch_no: int, live_batches: list[int], first_live: int
    ) -> None:
        if batch_no <= max(live_batches, default=-1):
            skip_batch(df)
            return
        with (self.folder / batch_no).draft() as temp_folder:
            df.write.parquet(temp_folder.path)
            temp_folder.write_note("first_live", first_live)
        self._written[batch_no] = temp_folder


class KeyedTable:
    """A table with one row per key, maintained by upserting batches of changes.

    For each key, the row with the greatest ``newest_by`` values is kept. Without ``newest_by``, the
    row from the latest batch is kept, and keys must be unique within a batch. A small table is
    rewritten on every merge. A large table appends deltas and compacts them once they reach the
    size of the base data, so the amortized cost of a merge scales with the batch, not the table.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self._columns = schema.fieldNames()
        self._key = list(key)
        self._newest_by = list(newest_by)
        storage_schema = StructType([*schema, StructField("merged_in", LongType())])
        self._table = BatchTable(folder, storage_schema)

    def exists(self) -> bool:
        return bool(self._table.live_batches())

    def merge(self, changes_df: DataFrame, batch_no: int) -> None:
        """Upsert one batch of changes."""
        changes_df = changes_df.select(
            *self._columns, F.lit(batch_no).cast("long").alias("merged_in")
        )
        if self._worth_rewriting():
            self._table.replace(
                self._newest(changes_df.unionByName(self._table.read())), batch_no
            )
        else:
            self._table.append(
                self._newest(changes_df) if self._newest_by else changes_df, batch_no
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._table.read()
        if len(self._table.live_batches()) > 1:
            df = self._newest(df)
        return df.select(self._columns)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self._key]
        latest_values = F.max_by(
            F.struct(*value_cols), F.struct(*self._newest_by, "merged_in")
        )
        return (
            df.groupBy(self._key)
            .agg(latest_values.alias("newest"))
            .select(*self._key, "newest.*")
        )

    def _worth_rewriting(self) -> bool:
        folder = self._table.folder
        sizes = [(folder / batch_no).size() for batch_no in self._table.live_batches()]
        return bool(sizes) and sizes[0] <= max(
            settings.max_rewrite_bytes(folder.spark), sum(sizes[1:])
        )

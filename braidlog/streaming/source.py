"""Log source: reads streams as a streaming DataFrame, as checkpointed batches or as a table."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from braidlog import schemas
from braidlog.errors import OptionError
from braidlog.operators.unpacking import unpack
from braidlog.schemas import ARRIVAL
from braidlog.sources.folder import Folder, Schema
from braidlog.sources.log import Log
from braidlog.sources.tables import BatchTable
from braidlog.streaming import pace, takeover
from braidlog.streaming.delivery import BatchDispatcher
from braidlog.streaming.losses import monitor_shard_loss
from braidlog.streaming.options import Options
from braidlog.streaming.progress import ProgressStore
from braidlog.streaming.running import BatchHandler, drain, running
from braidlog.streaming.start import StartingPosition, parse_starting_position

ALL_STREAMS = "*"

# Map table column names to source column names: the five fixed columns, then the optional ones.
_SOURCE_COLUMN_MAPPING = {
    "data": "data",
    "stream_name": "streamName",
    "partition_key": "partitionKey",
    "sequence_number": "sequenceNumber",
    ARRIVAL: "approximateArrivalTimestamp",
}
_SHARD_COLUMN_MAPPING = {"shard_id": "shardId", "sub_sequence": "subSequence"}

_logger = logging.getLogger(__name__)


class Source:
    """Reads user records from the selected streams of a log, beginning at a starting position.

    Pass options as a mapping, as keyword arguments or both; see the README. The schema is fixed:
    ``data``, ``streamName``, ``partitionKey``, ``sequenceNumber``, ``approximateArrivalTimestamp``.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, Any] | None = None,
        *,
        schema: Schema | None = None,
        **kwargs: Any,
    ):
        if schema is not None:
            raise OptionError("The source has a fixed schema and does not take another")
        options = Options({**(options or {}), **kwargs})
        self._names = [
            name.strip() for name in options.required("streamName").split(",")
        ]
        self._log = Log(spark, options.required("path"))
        self._fail_on_data_loss = options.flag("failOnDataLoss", True)
        self._avoid_empty_batches = options.flag("avoidEmptyBatches", True)
        self._deaggregate = options.flag("deaggregate", True)
        self._columns = _SOURCE_COLUMN_MAPPING | (
            _SHARD_COLUMN_MAPPING if options.flag("includeShard", False) else {}
        )
        self._pace = pace.FetchLimits(options)
        self._shard_limits = options.among(*pace.LIMIT_OPTIONS)
        if not self._avoid_empty_batches:
            self._shard_limits |= options.among("avoidEmptyBatches")
        self._file_limits = options.among("maxFilesPerTrigger", "maxBytesPerTrigger")

        start_millis = options.number("startingTimestamp", least=0)
        latest_millis = (
            time.time_ns() // 1_000_000 if start_millis is None else start_millis
        )
        self._start = parse_starting_position(
            spark, options.text("startingPosition"), latest_millis
        )
        self._depends_on_clock = start_millis is None and not self._start.is_oldest
        checkpoint = options.text("checkpointLocation")
        progress_path = options.text("progressPath")
        options.warn_of_unread()

        self._check_streams()
        self._first_listing = self._log.head().listing_segment
        self._progress: ProgressStore | None = None
        if checkpoint:
            self._open_checkpoint(Folder(spark, checkpoint), progress_path)

    def read(self) -> DataFrame:
        """Return the records written so far as a batch DataFrame."""
        return self._rows(
            self._start.admitted(self._log.records().where(self._is_read()))
        )

    def stream(self) -> DataFrame:
        """Return the records as a streaming DataFrame for use in any Structured Streaming query.

        No data is shuffled or copied. Batches read whole files, so row order is not guaranteed and
        batch size is limited by ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``. If an open shard
        disappears from the listing, the query fails, or warns if ``failOnDataLoss`` is false.
        """
        _reject_options(
            self._shard_limits, "needs batches cut by shard: use for_each_batch or feed"
        )
        if self._depends_on_clock and not self._progress:
            _logger.warning(
                "Without checkpointLocation a restart moves 'latest' and skips records"
            )
        return self._rows(self._start.admitted(self._arrivals()))

    def for_each_batch(self, handler: BatchHandler) -> DataStreamWriter:
        """Return a configured writer that calls ``handler(df, batch_no)`` for each micro-batch.

        At any scale, a batch holds each shard's records in one partition, in sequence order and up
        to the fetch limit, which bounds the task size for a hot shard. The query follows shard
        splits and merges, detects lost shards and checkpoints every shard's position. After a
        failure, the uncommitted batch is replayed with the same batch number and rows.
        """
        _reject_options(
            self._file_limits,
            "would break the order in a shard: use maxFetchRecordsPerShard",
        )
        progress = self._required_progress()
        first_batch_no = self._start.first_batch_no
        dispatcher = BatchDispatcher(
            log=self._log,
            streams=self._is_read(),
            start=self._start,
            pace=self._pace,
            progress=progress,
            fail_on_data_loss=self._fail_on_data_loss,
            avoid_empty_batches=self._avoid_empty_batches,
            handler=lambda df, batch_no: handler(
                self._rows(df), first_batch_no + batch_no
            ),
        )
        return (
            dispatcher.arrivals()
            .writeStream.foreachBatch(dispatcher.run_batch)
            .option("checkpointLocation", progress.checkpoint.path)
            .trigger(processingTime=f"{self._pace.interval_millis} milliseconds")
        )

    def drain(self, handler: BatchHandler) -> None:
        """Run :meth:`for_each_batch` on all available data, then clean up the backlog it wrote."""
        drain(self.for_each_batch(handler))
        self._progress.tidy_up(self._progress.batch(self._progress.last_finished()))

    @contextmanager
    def feed(
        self, build_query: Callable[[DataFrame], DataStreamWriter]
    ) -> Iterator[StreamingQuery]:
        """Run a downstream query on the batches of :meth:`for_each_batch` until the context exits.

        ``build_query`` creates the query from a streaming DataFrame. Each batch is staged as files
        in the checkpoint and becomes one downstream batch; positions advance once it completes.
        """
        checkpoint = self._required_progress().checkpoint
        batches = BatchTable(checkpoint / "handed", self._rows(self._arrivals()).schema)
        writer = build_query(batches.folder.in_all().stream(batches.schema))
        with running(
            writer.option("checkpointLocation", (checkpoint / "fed").path)
        ) as downstream:

            def forward_batch(batch_df: DataFrame, batch_no: int) -> None:
                batches.replace(batch_df, batch_no)
                downstream.processAllAvailable()

            with running(self.for_each_batch(forward_batch)) as query:
                yield query

    def positions(self, batch_no: int | None = None) -> DataFrame:
        """Return shard positions after a :meth:`for_each_batch` batch (default: last committed)."""
        progress = self._required_progress()
        first_batch_no = self._start.first_batch_no
        batch_index = (
            progress.last_finished() if batch_no is None else batch_no - first_batch_no
        )
        return progress.positions(progress.batch(batch_index))

    def lost_shards(self) -> DataFrame:
        """Return the streams' open shards that have left the listing since the source started."""
        return self._log.lost_shards().where(self._is_own_loss()).drop("segment")

    def leftovers(self) -> list[str]:
        """List the folders from previous runs that the checkpoint no longer needs."""
        return self._required_progress().leftovers()

    def _check_streams(self) -> None:
        if not self._log.folder.exists():
            raise OptionError(f"There is no log at {self._log.folder}")
        if ALL_STREAMS in self._names or not self._log.has_listing():
            return
        listed = (
            self._log.listing().where(self._is_read()).select("stream_name").distinct()
        )
        if unknown_streams := set(self._names) - {name for (name,) in listed.collect()}:
            message = f"There is no stream {min(unknown_streams)} at {self._log.folder}"
            if self._fail_on_data_loss:
                raise OptionError(message)
            _logger.warning(message)

    def _open_checkpoint(self, folder: Folder, progress_path: str | None) -> None:
        """Restore the starting position from the checkpoint, or persist it on the first run."""
        is_legacy = takeover.needs_migration(folder)
        checkpoint = folder / "resumed" if is_legacy else folder
        progress_dir = Folder(folder.spark, progress_path or checkpoint / "shards")

        def resolve_origin() -> dict[str, Any]:
            start = self._start
            stream = self._names[0]
            strict = self._fail_on_data_loss
            if is_legacy:
                start = takeover.get_resume_position(
                    folder, self._log, stream, start, strict
                )
            return {"start": asdict(start), "listing": self._first_listing}

        origin = (progress_dir / "origin").note_once(resolve_origin)
        self._start, self._first_listing = (
            StartingPosition(**origin["start"]),
            origin["listing"],
        )
        self._progress = ProgressStore(checkpoint, progress_dir, self._first_listing)

    def _required_progress(self) -> ProgressStore:
        if self._progress is None:
            raise OptionError(
                "The option checkpointLocation is required to keep shard positions"
            )
        return self._progress

    def _is_read(self) -> Column:
        return (
            F.lit(True)
            if ALL_STREAMS in self._names
            else F.col("stream_name").isin(self._names)
        )

    def _is_own_loss(self) -> Column:
        start_segment = -1 if self._first_listing is None else self._first_listing
        return self._is_read() & (F.col("segment") > start_segment)

    def _arrivals(self) -> DataFrame:
        options = {
            "ignoreMissingFiles": not self._fail_on_data_loss,
            **self._file_limits,
        }
        records = self._log.record_folder().stream(schemas.RECORDS, **options)
        records = records.where(self._is_read())
        if self._log.is_plain_table():
            return records
        loss_monitor = monitor_shard_loss(
            self._log, self._is_own_loss(), self._fail_on_data_loss
        )
        return records.unionByName(loss_monitor)

    def _rows(self, records: DataFrame) -> DataFrame:
        df = unpack(records) if self._deaggregate else records
        columns = [name for name in self._columns if name in df.columns]
        return df.select(columns).withColumnsRenamed(self._columns)


def rename_to_table_columns(df: DataFrame) -> DataFrame:
    """Rename the source's columns to the names used by tables and operators."""
    mapping = {
        public: name
        for name, public in (_SOURCE_COLUMN_MAPPING | _SHARD_COLUMN_MAPPING).items()
    }
    return df.withColumnsRenamed(mapping)


def _reject_options(unsupported: Mapping[str, str], reason: str) -> None:
    if unsupported:
        raise OptionError(f"The option {min(unsupported)} {reason}")

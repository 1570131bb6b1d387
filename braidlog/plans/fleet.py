"""Access to the tables that describe a fleet of streams, its consumers and its writers."""

import hashlib
import math
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog import schemas, settings
from braidlog.operators import events
from braidlog.operators.consumers import ConsumerTables
from braidlog.operators.lookup import lookup_join
from braidlog.operators.unpacking import unpack
from braidlog.sources.folder import Folder
from braidlog.sources.scratch import resolve_work_folder
from braidlog.streaming.source import ALL_STREAMS, Source, rename_to_table_columns

SCHEMAS = {
    "stream_catalog": schemas.CATALOG,
    "shard_listing": schemas.LISTING,
    "stream_records": schemas.RECORDS,
    "consumers": schemas.CONSUMERS,
    "offset_log": schemas.OFFSET_LOG,
    "shard_commits": schemas.COMMITS,
    "sink_rows": schemas.SINK_ROWS,
    "landed_records": schemas.LANDED_RECORDS,
    "checkpoint_files": schemas.CHECKPOINT_FILES,
    "watched_records": schemas.RECORDS,
    "events": schemas.USER_EVENTS,
}

# Timestamp of the shard listing, which jobs use as the default for "now".
LISTED_AT = datetime(2025, 3, 10, tzinfo=UTC)

# Source options that read every stream of a log from its oldest record.
FULL_LOG_OPTIONS = {
    "streamName": ALL_STREAMS,
    "startingPosition": "trim_horizon",
    "includeShard": True,
}


class Fleet:
    """A folder in which each table is a Parquet file or folder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._root = Folder(spark, data_dir)

    def folder(self, table: str) -> Folder:
        return self._root / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.folder(table).read(SCHEMAS[table])

    def stream(self, table: str) -> DataFrame:
        """Read the table in place as a stream. Files added later arrive as new micro-batches."""
        return self.folder(table).stream(SCHEMAS[table])

    def stream_in_batches(self, table: str, max_batches: int) -> DataFrame:
        """Stream the table, reading its existing files in at most ``max_batches`` micro-batches."""
        max_files = self.files_per_batch(table, max_batches)
        return self.folder(table).stream(SCHEMAS[table], maxFilesPerTrigger=max_files)

    def files_per_batch(self, table: str, max_batches: int) -> int:
        return max(1, math.ceil(len(self.read(table).inputFiles()) / max_batches))

    def edition(self, work_dir: str | None, *tables: str, **parameters: Any) -> Folder:
        """Return the versioned output folder for a batch job's input tables and parameters.

        If neither has changed, the previous run's folder is reused so that the job only writes
        missing outputs. Otherwise a new numbered folder is returned.
        """
        input_state = [sorted(parameters.items())]
        for table in tables:
            folder = self.folder(table)
            files = sorted(self.read(table).inputFiles())
            input_state.append([files, folder.size(), folder.modified_millis()])
        fingerprint = hashlib.sha256(repr(input_state).encode()).hexdigest()
        return resolve_work_folder(self.spark, work_dir).edition(fingerprint)

    def on_all_cores(self, table: str, df: DataFrame) -> DataFrame:
        """Repartition ``df`` for parsing if scanning ``table`` would leave most cores idle."""
        parallelism = self.spark.sparkContext.defaultParallelism
        scan_tasks = self.folder(table).size() / settings.min_split_bytes(self.spark)
        return df.repartition(parallelism) if scan_tasks < parallelism / 2 else df

    def source(self, **options: Any) -> Source:
        """Create a source over all of the fleet's records, starting from the oldest by default."""
        return Source(
            self.spark,
            {"path": self.folder("stream_records"), **FULL_LOG_OPTIONS, **options},
        )

    def record_stream(self, **options: Any) -> DataFrame:
        """Stream from :meth:`source`, with columns renamed to match the table schemas."""
        return rename_to_table_columns(self.source(**options).stream())

    def payload_stream(self, payload_format: str) -> DataFrame:
        """Filter to the streams that declare ``payload_format``, then deaggregate their records."""
        matching_streams = self.catalog.where(F.col("payload_format") == payload_format)
        return unpack(
            self.stream_with_catalog(matching_streams.select("stream_name"), "semi")
        )

    def decoded_stream(self) -> DataFrame:
        """Stream the user records of the JSON streams, with event fields parsed where present."""
        return events.with_event_fields(
            self.on_all_cores("stream_records", self.payload_stream("json"))
        )

    def stream_with_catalog(self, catalog: DataFrame, how: str) -> DataFrame:
        """Join the stream of stored records with a subset of the catalog."""
        records = self.record_stream(deaggregate=False)
        distribution_keys = ["sequence_number"]
        return lookup_join(
            records,
            catalog,
            ["stream_name"],
            how,
            spread_by=distribution_keys,
            like=self.records,
        )

    @property
    def catalog(self) -> DataFrame:
        return self.read("stream_catalog")

    @property
    def listing(self) -> DataFrame:
        return self.read("shard_listing")

    @property
    def records(self) -> DataFrame:
        return self.read("stream_records")

    @property
    def offset_log(self) -> DataFrame:
        return self.read("offset_log")

    @property
    def offset_texts(self) -> DataFrame:
        """The offset log, repartitioned if needed for jobs that parse all of it."""
        return self.on_all_cores("offset_log", self.offset_log)

    @property
    def commits(self) -> DataFrame:
        return self.read("shard_commits")

    @property
    def sink_rows(self) -> DataFrame:
        return self.read("sink_rows")

    def consumers(self) -> ConsumerTables:
        return ConsumerTables(
            self.read("consumers"), self.offset_log, self.commits, self.listing
        )

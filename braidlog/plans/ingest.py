"""Streaming jobs that ingest the records of a log into tables."""

import math
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from braidlog import schemas
from braidlog.functions.clock import SECONDS_PER_HOUR, period_start, utc_day, utc_hour
from braidlog.functions.numbers import to_sort_key, sort_key_to_digits
from braidlog.operators import events, topology, unpacking
from braidlog.plans.fleet import FULL_LOG_OPTIONS, Fleet
from braidlog.schemas import ARRIVAL, POSITION, SHARD, STORED_RECORD, USER_RECORD
from braidlog.sources.folder import Folder
from braidlog.sources.scratch import resolve_work_folder
from braidlog.sources.tables import BatchTable
from braidlog.streaming.running import append_rows, get_checkpoint_folder
from braidlog.streaming.source import Source, rename_to_table_columns

_RECORD_ID_COLUMNS = [*SHARD, "sequence_number", "sub_sequence", "partition_key"]
# Ingestion favors throughput, so its per-shard fetch limit is higher than the source default.
_INGEST_MAX_RECORDS = 1_000_000


class IngestJob:
    """Writes each user record of a log to the ``landed`` table exactly once, in order per shard.

    The job can be stopped at any time and restarted from the same work folder. Rows are tagged
    with the ``run_no`` that wrote them. Extra options are passed to the source.
    """

    def __init__(self, log: Folder, work_folder: Folder, run_no: int = 1, **options):
        self._source = _create_full_log_source(
            log,
            work_folder,
            {"maxFetchRecordsPerShard": _INGEST_MAX_RECORDS, **options},
        )
        schema = f"stream_name string, {schemas.USER_RECORDS}, run_no int"
        self._table = BatchTable(work_folder / "landed", schema)
        self._run_no = run_no

    def writer(self) -> DataStreamWriter:
        """Return the configured stream writer without starting it."""
        return self._source.for_each_batch(self._land)

    def catch_up(self) -> DataFrame:
        """Process all available records, stop, and return the ``landed`` table."""
        self._source.drain(self._land)
        return self._table.read()

    def shard_report(self) -> DataFrame:
        """Return the ingested record counts and current position of each shard."""
        landed_counts = self._table.read().groupBy(SHARD).count()
        shards = self._source.positions().join(landed_counts, SHARD, "left")
        user_record_count = F.zeroifnull("count").alias("user_records")
        return shards.select(*SHARD, "records", user_record_count, *POSITION)

    def _land(self, rows: DataFrame, batch_no: int) -> None:
        rows = rename_to_table_columns(rows).select("stream_name", *USER_RECORD)
        self._table.append(rows.withColumn("run_no", F.lit(self._run_no)), batch_no)


class FetchJob:
    """Copies a log's stored records to the ``fetched`` table in size-limited batches.

    Records are not deaggregated. Rows are tagged with their ``batch_no`` and ``run_no``. Extra
    options are passed to the source.
    """

    def __init__(self, log: Folder, work_folder: Folder, run_no: int = 1, **options):
        self.source = _create_full_log_source(
            log, work_folder, {"deaggregate": False, **options}
        )
        schema = f"{schemas.RECORDS}, batch_no bigint, run_no int"
        self._table = BatchTable(work_folder / "fetched", schema)
        self._run_no = run_no

    def store(self, rows: DataFrame, batch_no: int) -> None:
        """Append one micro-batch from the source to the ``fetched`` table."""
        metadata_columns = {
            "batch_no": F.lit(batch_no).cast("long"),
            "run_no": F.lit(self._run_no),
        }
        records = rename_to_table_columns(rows).select(STORED_RECORD)
        self._table.append(records.withColumns(metadata_columns), batch_no)

    def catch_up(self) -> Self:
        """Process all available records."""
        self.source.drain(self.store)
        return self

    def batch_report(self) -> DataFrame:
        """Return the record counts and sequence number range per shard and batch."""
        sort_key = to_sort_key("sequence_number")
        return self._totals(
            "batch_no",
            sort_key_to_digits(F.min(sort_key)).alias("first_sequence_number"),
            sort_key_to_digits(F.max(sort_key)).alias("last_sequence_number"),
        )

    def run_report(self) -> DataFrame:
        """Return the batch and record counts per shard and run."""
        totals = self._totals("run_no", F.count_distinct("batch_no").alias("batches"))
        return totals.select(*SHARD, "run_no", "batches", "records", "user_records")

    def _totals(self, group_column: str, *more: Column) -> DataFrame:
        records = self._table.read().withColumn(
            "held", unpacking.user_record_count("data")
        )
        counts = F.count("*").alias("records"), F.sum("held").alias("user_records")
        return records.groupBy(*SHARD, group_column).agg(*counts, *more)


class MirrorJob:
    """Appends a log's user records to the ``mirrored`` table as they arrive, without a shuffle.

    Unless ``failOnDataLoss`` is false, the query fails when an open shard is lost. A new job using
    the same work folder can then resume without that shard.
    """

    def __init__(self, log: Folder, work_folder: Folder, **options):
        self._source = _create_full_log_source(log, work_folder, options)
        self._work = work_folder

    def writer(self) -> DataStreamWriter:
        """Return the configured stream writer without starting it."""
        writer = rename_to_table_columns(self._source.stream()).writeStream.format(
            "parquet"
        )
        checkpoint_path = get_checkpoint_folder(self._work).path
        return writer.options(
            path=(self._work / "mirrored").path, checkpointLocation=checkpoint_path
        )

    def stream_report(self, streams: DataFrame) -> DataFrame:
        """Return the mirrored volume and lost shards for each ``stream_name`` in ``streams``."""
        records = (self._work / "mirrored").read("stream_name string, data binary")
        totals = records.groupBy("stream_name").agg(
            F.count("*").alias("user_records"),
            F.sum(F.length("data")).alias("payload_bytes"),
        )
        lost_shards = self._source.lost_shards().groupBy("stream_name")
        lost_shards = lost_shards.agg(
            topology.collect_sorted_ids("shard_id").alias("lost_shards")
        )
        report = streams.join(totals, "stream_name", "left").join(
            lost_shards, "stream_name", "left"
        )
        return report.fillna(0).withColumn(
            "lost_shards", F.coalesce("lost_shards", F.array())
        )


def stream_ingest_oldest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest all streams from their oldest record.

    Returns the deaggregated records with the source's five columns.
    """
    job = IngestJob(
        Fleet(spark, data_dir).folder("stream_records"),
        resolve_work_folder(spark, work_dir),
    )
    landed_records = job.catch_up()
    return landed_records.select(
        "data", "stream_name", "partition_key", "sequence_number", ARRIVAL
    )


def stream_capped_drain(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Drain the backlog with a per-shard fetch limit, and report counts per shard and batch.

    The limit is the smallest that drains the largest shard within ``batches`` micro-batches.
    """
    fleet = Fleet(spark, data_dir)
    max_shard_records = (
        fleet.records.groupBy(SHARD).count().agg(F.max("count")).first()[0] or 1
    )
    fetch_limit = math.ceil(max_shard_records / batches)
    return _drain_in_batches(
        fleet, resolve_work_folder(spark, work_dir), maxFetchRecordsPerShard=fetch_limit
    )


def stream_time_budget_fetch(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    budget_millis: int = 1000,
    pause_millis: int = 0,
) -> DataFrame:
    """Drain the backlog in batches that fetch as many pages per shard as fit in a time budget.

    Each page uses at least ``pause_millis`` of the budget. Batch boundaries depend on cluster
    speed, but every record is in exactly one batch and per-shard order is preserved.
    """
    return _drain_in_batches(
        Fleet(spark, data_dir),
        resolve_work_folder(spark, work_dir),
        maxFetchTimeInMs=budget_millis,
        addIdleTimeBetweenReads=pause_millis > 0,
        idleTimeBetweenReadsInMs=pause_millis,
    )


def stream_json_decode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the JSON streams into a typed table of events, and quarantine all other payloads.

    The two tables are the ``table=events`` and ``table=quarantine`` partitions of ``decoded``. They
    are committed atomically, so each user record is in exactly one of them even after a failure.
    """
    is_event = F.col("is_event")
    routed_records = (
        Fleet(spark, data_dir)
        .decoded_stream()
        .select(
            *_RECORD_ID_COLUMNS,
            ARRIVAL,
            *(
                F.when(is_event, F.col(name)).alias(name)
                for name in events.EVENT_FIELDS
            ),
            F.when(~is_event, F.col("data")).alias("data"),
            F.when(is_event, "events").otherwise("quarantine").alias("table"),
        )
    )
    decoded = append_rows(
        routed_records, resolve_work_folder(spark, work_dir), "decoded", "table"
    )
    return decoded.where(F.col("table") == "events").select(
        *_RECORD_ID_COLUMNS, *events.EVENT_FIELDS
    )


def stream_hourly_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append all user records to ``archive``, partitioned by day and hour; return its manifest."""
    records = Fleet(spark, data_dir).source(includeShard=False).stream()
    arrival_column = "approximateArrivalTimestamp"
    records = records.withColumns(
        {"day": utc_day(arrival_column), "hour": utc_hour(arrival_column)}
    )
    # Rebalance so that small partitions produce one file and large ones are split as needed.
    records = records.hint("rebalance", "day", "hour")
    archive = append_rows(
        records, resolve_work_folder(spark, work_dir), "archive", "day", "hour"
    )
    return (
        rename_to_table_columns(archive)
        .groupBy(
            "stream_name", period_start(ARRIVAL, SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("user_records"),
            F.sum(F.length("data")).alias("payload_bytes"),
            F.count_distinct("partition_key").alias("partition_keys"),
        )
    )


def _drain_in_batches(fleet: Fleet, work_folder: Folder, **limits) -> DataFrame:
    return (
        FetchJob(fleet.folder("stream_records"), work_folder, **limits)
        .catch_up()
        .batch_report()
    )


def _create_full_log_source(log: Folder, work_folder: Folder, options: dict) -> Source:
    defaults = {
        "path": log,
        "checkpointLocation": get_checkpoint_folder(work_folder),
        **FULL_LOG_OPTIONS,
    }
    return Source(log.spark, defaults | options)

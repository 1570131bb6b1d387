"""Streaming jobs that publish to their own output streams in a new ``log``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog.functions.numbers import to_sort_key
from braidlog.operators.columns import evaluate_once
from braidlog.plans.fleet import FULL_LOG_OPTIONS, Fleet
from braidlog.schemas import SHARD
from braidlog.sources.folder import Folder
from braidlog.sources.log import Log
from braidlog.sources.scratch import resolve_work_folder
from braidlog.streaming.running import catch_up
from braidlog.streaming.sink import Sink
from braidlog.streaming.source import Source, rename_to_table_columns

_COUNT_PAYLOAD_SCHEMA = "stream_name string, user_records bigint"
# Timestamps are serialized as epoch microseconds to be independent of time zone and format.
_EVENT_PAYLOAD_SCHEMA = (
    "event_id bigint, micros bigint, event_type string, value double, props string"
)


def stream_relay_random_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, shards: int = 2
) -> DataFrame:
    """Copy all payloads to the ``relay`` stream with random partition keys to remove key skew."""
    work_folder = resolve_work_folder(spark, work_dir)
    log = _create_log_with_streams(work_folder, ["relay"], shards)
    payloads = Fleet(spark, data_dir).source().stream()
    rekeyed = payloads.select(F.rand().cast("string").alias("partitionKey"), "data")
    sink = Sink(spark, path=log.folder, streamName="relay")
    catch_up(sink.writer(rekeyed).outputMode("update"), work_folder)
    return log.records().select("shard_id", "partition_key", "sequence_number", "data")


def stream_fan_out_by_kind(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, shards: int = 4
) -> DataFrame:
    """Route the JSON streams to ``readings``, ``control`` and ``dead-letters``, preserving keys.

    Each batch is written to all three streams in one segment, so none can miss or duplicate it.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    log = _create_log_with_streams(
        work_folder, ["readings", "control", "dead-letters"], shards
    )
    destination = (
        F.when(~F.col("is_event"), "dead-letters")
        .when(F.col("kind") == "reading", "readings")
        .otherwise("control")
    )
    routed_records = (
        Fleet(spark, data_dir)
        .decoded_stream()
        .select(
            destination.alias("destination"),
            F.col("partition_key").alias("partitionKey"),
            "data",
        )
    )
    sink = Sink(
        spark, path=log.folder, streamNameColumn="destination", failOnRefusedRows=False
    )
    catch_up(sink.writer(routed_records), work_folder)
    return log.records().select(*SHARD, "partition_key", "data")


def sink_update_mode_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    shards: int = 4,
    batches: int = 2,
) -> DataFrame:
    """Publish each key's running count to the ``counts`` stream whenever a batch updates it.

    Returns the latest count for each key, read back from that stream.
    """
    fleet = Fleet(spark, data_dir)
    work_folder = resolve_work_folder(spark, work_dir)
    log = _create_log_with_streams(work_folder, ["counts"], shards)
    count_updates = (
        fleet.record_stream(
            maxFilesPerTrigger=fleet.files_per_batch("stream_records", batches)
        )
        .groupBy("stream_name", F.col("partition_key").alias("partitionKey"))
        .agg(F.count("*").alias("user_records"))
        .select(
            "partitionKey",
            F.to_json(F.struct("stream_name", "user_records")).alias("data"),
        )
    )
    sink = Sink(spark, path=log.folder, streamName="counts", failOnRefusedRows=False)
    catch_up(sink.writer(count_updates).outputMode("update"), work_folder)

    latest_update = F.max_by(
        F.struct("shard_id", "payload.user_records"), to_sort_key("sequence_number")
    )
    return (
        _read_json(log, _COUNT_PAYLOAD_SCHEMA)
        .groupBy("payload.stream_name", "partition_key")
        .agg(latest_update.alias("last"))
        .select("stream_name", "partition_key", "last.*")
    )


def table_publish_to_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, shards: int = 4
) -> DataFrame:
    """Publish the user events table as JSON keyed by user, then read back the decoded events.

    Rows with a null ``user_id`` have no partition key and are stored with the log's rejected rows.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    log = _create_log_with_streams(work_folder, ["events"], shards)
    detail_columns = ["event_type", "value", "props"]
    payload = F.to_json(
        F.struct("event_id", F.unix_micros("ts").alias("micros"), *detail_columns)
    )
    events = Fleet(spark, data_dir).stream("events")
    events = events.select(
        F.col("user_id").cast("string").alias("partitionKey"), payload.alias("data")
    )
    sink = Sink(spark, path=log.folder, streamName="events", failOnRefusedRows=False)
    catch_up(sink.writer(events), work_folder)

    return _read_json(log, _EVENT_PAYLOAD_SCHEMA).select(
        "shard_id",
        "payload.event_id",
        F.timestamp_micros("payload.micros").alias("ts"),
        F.col("partition_key").cast("long").alias("user_id"),
        *(f"payload.{name}" for name in detail_columns),
    )


def _create_log_with_streams(work_folder: Folder, names: list[str], shards: int) -> Log:
    log = Log(work_folder.spark, work_folder / "log")
    if not log.has_listing():
        log.create_streams(names, shards)
    return log


def _read_json(log: Log, schema: str) -> DataFrame:
    records = rename_to_table_columns(
        Source(log.spark, FULL_LOG_OPTIONS, path=log.folder).read()
    )
    return evaluate_once(
        records, "payload", F.from_json(F.col("data").cast("string"), schema)
    )

"""Batch jobs that find positions in shards and read records from them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from braidlog.functions.numbers import sort_key_to_digits
from braidlog.operators import commit_log, fetch, progress
from braidlog.operators.unpacking import unpack
from braidlog.plans.fleet import LISTED_AT, Fleet
from braidlog.plans.micro_batch import MicroBatch, get_consumers_after_steps
from braidlog.schemas import ARRIVAL, CONSUMER_BATCH, CONSUMER_SHARD, USER_RECORD
from braidlog.sources.scratch import resolve_work_folder
from braidlog.streaming.source import rename_to_table_columns


def read_from_timestamp(
    spark: SparkSession, data_dir: str, since: datetime = LISTED_AT - timedelta(days=2)
) -> DataFrame:
    """Read every user record that arrived at or after ``since``, for a backfill."""
    since_millis = round(since.timestamp() * 1000)
    source = Fleet(spark, data_dir).source(
        startingPosition="latest", startingTimestamp=since_millis
    )
    return rename_to_table_columns(source.read()).select("stream_name", *USER_RECORD)


def seek_timestamp_positions(
    spark: SparkSession, data_dir: str, since: datetime = LISTED_AT - timedelta(days=3)
) -> DataFrame:
    """Return the position to seek to in each shard to read all records from ``since`` onward."""
    fleet = Fleet(spark, data_dir)
    return progress.seek_positions(fleet.records, fleet.listing, since)


def shard_head_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve "latest" to the position just after each shard's newest record."""
    fleet = Fleet(spark, data_dir)
    return progress.head_positions(fleet.records, fleet.listing)


def replay_finished_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each consumer's last finished batch and return all of its user records."""
    fleet = Fleet(spark, data_dir)
    last_batches = commit_log.get_replayable_batches(
        commit_log.last_batches(commit_log.get_finished_batches(fleet.offset_log))
    )
    end_positions = commit_log.get_checkpoints(fleet.offset_log, fleet.commits)
    reads = commit_log.reconstruct_reads(
        last_batches, end_positions, fleet.read("consumers")
    )
    records = fetch.execute_reads(fleet.records, *fetch.stage_positions(reads))
    return unpack(records).select(*CONSUMER_BATCH, *USER_RECORD)


def batch_fetch_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the user records after each checkpoint entry, up to the consumer's fetch limit."""
    fleet = Fleet(spark, data_dir)
    checkpoint = fleet.consumers().checkpoint
    columns = ["partition_key", ARRIVAL, "data"]
    records = fetch.fetch_first_records(
        fleet.records, checkpoint, CONSUMER_SHARD, columns
    )
    records = records.withColumn("sequence_number", sort_key_to_digits("sequence_key"))
    return unpack(records).select("consumer_id", *USER_RECORD, "fetch_rank")


def micro_batch_commit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, step: int = 0
) -> DataFrame:
    """Run one micro-batch for every consumer, and return its end position in each shard.

    Step 0 resumes from the fleet's logs, and later steps resume from the previous step in the same
    ``work_dir``. Each step writes its serialized offsets, user records, commit log and findings to
    a folder named after its number. Rerunning a step only writes missing outputs.
    """
    fleet = Fleet(spark, data_dir)
    work_folder = resolve_work_folder(spark, work_dir)
    consumers = get_consumers_after_steps(fleet.consumers(), work_folder, step)
    return MicroBatch(work_folder / step).run(consumers, fleet.records)

"""Reports on consumer lag and historical batch volumes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from braidlog.operators import commit_log, history, progress
from braidlog.plans.fleet import LISTED_AT, Fleet
from braidlog.sources.scratch import stage


def shards_with_new_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next record of each checkpointed shard that has unread records."""
    fleet = Fleet(spark, data_dir)
    return progress.get_next_records(fleet.records, fleet.consumers().checkpoint)


def next_batch_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each consumer triggers a new batch, and why. Idle streams trigger none."""
    fleet = Fleet(spark, data_dir)
    consumers = fleet.consumers()
    valid_consumers = consumers.options.join(consumers.broken, "consumer_id", "anti")
    return progress.evaluate_batch_triggers(
        valid_consumers, consumers.checkpoint, fleet.listing, fleet.records
    )


def shard_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag per consumer and shard, in records, bytes and milliseconds."""
    fleet = Fleet(spark, data_dir)
    return progress.compute_lag(fleet.records, fleet.consumers().checkpoint)


def consumer_backlog(
    spark: SparkSession,
    data_dir: str,
    now: datetime = LISTED_AT,
    warning_hours: int = 24,
) -> DataFrame:
    """Count each consumer's unread records, including new shards, and how many expire soon."""
    fleet = Fleet(spark, data_dir)
    consumers = fleet.consumers()
    positions = (
        consumers.next_positions(consumers.sound)
        .join(
            fleet.catalog.select("stream_name", "retention_hours"),
            "stream_name",
            "left",
        )
        .withColumn("cut_off", history.cut_off(now + timedelta(hours=warning_hours)))
    )
    return progress.backlogs(fleet.records, stage(positions), consumers.sound)


def batch_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume of each finished batch and the latency of its oldest record."""
    fleet = Fleet(spark, data_dir)
    batches = stage(
        commit_log.get_replayable_batches(
            commit_log.get_finished_batches(fleet.offset_texts)
        )
    )
    reads = commit_log.reconstruct_reads(
        batches, fleet.commits, fleet.read("consumers")
    )
    return progress.compute_batch_volumes(fleet.records, reads, batches)

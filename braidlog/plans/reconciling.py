"""Jobs that reconcile consumer start options and checkpoints with the shard listing."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog.functions.positions import is_active
from braidlog.operators import findings, progress, reconcile, starts
from braidlog.plans.fleet import LISTED_AT, Fleet
from braidlog.schemas import CONSUMER_SHARD, POSITION, SHARD
from braidlog.sources.scratch import stage, resolve_work_folder


def start_positions_resolve(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve each consumer's start option to a position in every shard.

    Invalid options are reported in ``findings``.
    """
    fleet = Fleet(spark, data_dir)
    parsed_starts = stage(starts.with_parsed_start(fleet.read("consumers")))
    findings.report_findings(
        resolve_work_folder(spark, work_dir),
        starts.report_invalid_starts(parsed_starts),
    )
    positions = starts.with_initial_position(fleet.listing.select(SHARD), parsed_starts)
    return positions.select(*CONSUMER_SHARD, *POSITION, "from_map")


def shards_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the open shards that a running consumer is not reading yet."""
    consumers = Fleet(spark, data_dir).consumers()
    return reconcile.find_new_shards(consumers.checkpoint, consumers.listing)


def shards_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkpointed shards that are no longer listed, and flag those that were drained."""
    lost_shards = Fleet(spark, data_dir).consumers().entries.where(reconcile.is_lost())
    was_drained = (~is_active()).alias("was_drained")
    return lost_shards.select(*CONSUMER_SHARD, "stream_name", *POSITION, was_drained)


def data_loss_policy(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decide whether each consumer continues, warns or fails; list lost shards in ``findings``."""
    consumers = Fleet(spark, data_dir).consumers()
    loss_findings = reconcile.report_lost_shards(
        consumers.checkpoint, reconcile.fails_on_loss()
    )
    findings.report_findings(resolve_work_folder(spark, work_dir), loss_findings)
    return reconcile.evaluate_loss_policies(consumers.checkpoint)


def reconcile_shards(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the start positions of each consumer's next batch, allowing data loss.

    Warnings are reported in ``findings``.
    """
    consumers = Fleet(spark, data_dir).consumers()
    findings.report_findings(
        resolve_work_folder(spark, work_dir), *consumers.faults(allow_loss=True)
    )
    valid_consumers = consumers.sound
    unlisted_entries = reconcile.get_unlisted_stream_entries(
        consumers.checkpoint, consumers.listing
    )
    unlisted_entries = unlisted_entries.join(
        valid_consumers, "consumer_id", "semi"
    ).withColumn("origin", F.lit("kept"))
    columns = [*CONSUMER_SHARD, "origin", *POSITION]
    return (
        consumers.next_positions(valid_consumers)
        .select(columns)
        .union(unlisted_entries.select(columns))
    )


def shards_ready_to_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each shard's ancestors are drained, as required for per-key ordering."""
    consumers = Fleet(spark, data_dir).consumers()
    return reconcile.compute_shard_readiness(consumers.checkpoint, consumers.listing)


def reshard_skipped_records(
    spark: SparkSession, data_dir: str, now: datetime = LISTED_AT
) -> DataFrame:
    """Count the records that consumers restarted at ``now`` would skip in newly created shards.

    A new shard is read from the consumer's start option, so "latest" resolves to the restart time.
    """
    fleet = Fleet(spark, data_dir)
    restart_options = fleet.read("consumers").withColumn("started_at", F.lit(now))
    consumers = replace(fleet.consumers(), options=restart_options)
    running_consumers = consumers.sound.where(F.col("next_batch_no") > 0)
    new_positions = consumers.next_positions(running_consumers).where(
        F.col("origin") != "kept"
    )
    return progress.count_skipped_records(fleet.records, stage(new_positions))

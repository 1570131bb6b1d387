"""Reconcile checkpoints with the current shard listing.

``checkpoint`` is always a table of checkpoint entries including ``stream_name`` and ``is_listed``.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog.errors import DataLossError
from braidlog.functions.positions import is_active, row_position
from braidlog.operators import findings, graphs, topology
from braidlog.operators.columns import with_position
from braidlog.operators.lookup import lookup_join
from braidlog.schemas import CONSUMER_SHARD, POSITION, SHARD
from braidlog.sources.scratch import stage

_logger = logging.getLogger(__name__)


def fails_on_loss() -> Column:
    """Return whether the consumer is configured to fail on data loss (true by default)."""
    return F.coalesce("fail_on_data_loss", F.lit(True))


def with_is_listed(entries: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``is_listed``, indicating whether the entry's shard is still in the listing."""
    listed_shards = listing.select(*SHARD, F.lit(True).alias("is_listed"))
    return entries.join(listed_shards, SHARD, "left").fillna({"is_listed": False})


def is_lost() -> Column:
    """Return whether the entry's shard has expired or was deleted."""
    return ~F.col("is_listed")


def report_lost_shards(checkpoint: DataFrame, fatal: Column | bool) -> DataFrame:
    """Return a finding for each lost shard."""
    return findings.build_findings(
        checkpoint.where(is_lost()), "lost_shard", loss_message(fatal), fatal
    )


def check_data_loss(positions: DataFrame, listing: DataFrame, fatal: bool) -> None:
    """Check one query for unfinished shards no longer listed; raise if ``fatal``, else warn."""
    lost_shards = with_is_listed(positions, listing).where(is_lost() & is_active())
    lost_count, sample_message = lost_shards.agg(
        F.count("*"), F.min(loss_message(fatal))
    ).first()
    if lost_count and fatal:
        raise DataLossError(f"Shards lost: {lost_count}. {sample_message}")
    if lost_count:
        _logger.warning("Shards lost: %d. %s", lost_count, sample_message)


def evaluate_loss_policies(checkpoint: DataFrame) -> DataFrame:
    """Return each consumer's action (ok, warn or fail) and its lost and retained shard counts."""
    shard_counts = checkpoint.groupBy(
        "consumer_id", "stream_name", "fail_on_data_loss"
    ).agg(
        F.count_if(is_lost()).alias("lost_shards"),
        F.count_if(~is_lost()).alias("kept_shards"),
    )
    action = (
        F.when(F.col("lost_shards") == 0, "ok")
        .when(fails_on_loss(), "fail")
        .otherwise("warn")
    )
    return shard_counts.select(
        "consumer_id",
        "stream_name",
        action.alias("action"),
        "lost_shards",
        "kept_shards",
    )


def find_untracked_open_shards(checkpoint: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the open shards missing from each checkpoint, with their declared ``parents``."""
    shards = listing.where(topology.is_open()).select(
        *SHARD, topology.declared_parent_ids().alias("parents")
    )
    consumers = checkpoint.select("consumer_id", "stream_name").distinct()
    shards = lookup_join(shards, consumers, ["stream_name"], spread_by=["shard_id"])
    return shards.join(checkpoint.select(CONSUMER_SHARD), CONSUMER_SHARD, "anti")


def find_new_shards(checkpoint: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the open shards missing from each checkpoint, with a count of tracked parents."""
    tracked_parents = checkpoint.where(~is_lost()).select(
        "consumer_id", F.col("shard_id").alias("parent"), F.lit(True).alias("known")
    )
    return (
        find_untracked_open_shards(checkpoint, listing)
        .withColumn("parent", F.explode_outer("parents"))
        .join(tracked_parents, ["consumer_id", "parent"], "left")
        .groupBy(*CONSUMER_SHARD, "stream_name")
        .agg(F.count("known").cast("int").alias("known_parents"))
    )


def next_positions(initial_positions: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """Resolve the next batch's start positions for each consumer's listed shards.

    ``origin`` is ``kept`` for a checkpointed shard, ``new_open`` for an untracked open shard, and
    ``new_ancestor`` for a closed ancestor reachable from one through untracked shards only. New
    shards start at their initial position. All other closed shards were already consumed and are
    omitted.
    """
    lineage = topology.is_open().alias("is_open"), topology.declared_parent_ids().alias(
        "parents"
    )
    entries = checkpoint.select(*CONSUMER_SHARD, row_position().alias("entry"))
    shards = initial_positions.select("consumer_id", *SHARD, *POSITION, *lineage)
    shards = stage(shards.join(entries, CONSUMER_SHARD, "left"))

    # Only untracked shards have parent edges, so the traversal stops at checkpointed shards.
    edges = shards.where(F.isnull("entry")).select(
        "consumer_id",
        F.col("shard_id").alias("child"),
        F.explode("parents").alias("parent"),
        F.when(F.col("is_open"), "new_ancestor").alias("origin"),
    )
    ancestors = graphs.find_ancestors(edges, ["consumer_id"]).withColumnRenamed(
        "node", "shard_id"
    )
    origin = (
        F.when(F.isnotnull("entry"), "kept")
        .when(F.col("is_open"), "new_open")
        .otherwise(F.col("origin"))
    )
    return (
        with_position(shards, F.coalesce("entry", row_position()))
        .join(ancestors, CONSUMER_SHARD, "left")
        .select("consumer_id", *SHARD, "is_open", origin.alias("origin"), *POSITION)
        .where(F.isnotnull("origin"))
    )


def get_unlisted_stream_entries(checkpoint: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the checkpoint entries of streams with no listed shards.

    An empty listing is more likely a failed call than a deleted stream, so these entries are
    carried over instead of being dropped.
    """
    return checkpoint.join(
        listing.select("stream_name").distinct(), "stream_name", "anti"
    )


def compute_shard_readiness(checkpoint: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the readiness and unfinished ancestors of each consumer's active shards."""
    active_shards = checkpoint.where(is_active() & ~is_lost()).select(
        "consumer_id", *SHARD
    )
    unfinished_shards = active_shards.select(
        "consumer_id", F.col("shard_id").alias("ancestor_shard_id")
    )
    blocked_shards = (
        active_shards.join(
            topology.ancestors(listing, active_shards.select(SHARD).distinct()), SHARD
        )
        .join(unfinished_shards, unfinished_shards.columns, "semi")
        .groupBy(CONSUMER_SHARD)
        .agg(topology.collect_sorted_ids("ancestor_shard_id").alias("waiting_for"))
    )
    return active_shards.join(blocked_shards, CONSUMER_SHARD, "left").select(
        *CONSUMER_SHARD,
        F.isnull("waiting_for").alias("is_ready"),
        F.coalesce("waiting_for", F.array()).alias("waiting_for"),
    )


def loss_message(fatal: Column | bool) -> Column:
    """Build an error or warning message identifying the lost shard and the consequences."""
    description = F.format_string(
        "%s of stream %s has expired or was deleted", "shard_id", "stream_name"
    )
    outcome = F.when(
        F.lit(fatal), "; set failOnDataLoss to false to go on without it"
    ).otherwise("; going on without it, so records may have been missed")
    return F.concat(description, outcome)

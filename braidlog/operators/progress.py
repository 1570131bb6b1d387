"""Compute consumer positions, lag and backlog metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog.functions.clock import SECONDS_PER_HOUR, millis_between, period_index
from braidlog.functions.numbers import sort_key_to_digits
from braidlog.functions.positions import (
    AFTER_SEQUENCE_NUMBER,
    AT_SEQUENCE_NUMBER,
    SHARD_END,
    TRIM_HORIZON,
    is_within_bounds,
    position_bounds,
    is_active,
    build_position,
)
from braidlog.operators import fetch, reconcile, topology
from braidlog.operators.columns import with_position
from braidlog.operators.lookup import lookup_join
from braidlog.schemas import ARRIVAL, CONSUMER_BATCH, CONSUMER_SHARD, POSITION, SHARD
from braidlog.sources.scratch import stage

_CONSUMER_POSITION_COLUMNS = ["consumer_id", *SHARD, *POSITION]


def summarize_record_ranges(records: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate record counts and sequence and arrival ranges by shard and ``group_cols``.

    A position bounds either the sequence number or the arrival time, never both. A group therefore
    has a record within bounds if and only if (``last_key``, ``last_arrival``) is within bounds.
    """
    return (
        fetch.with_sequence_key(records)
        .groupBy(*SHARD, *group_cols)
        .agg(
            F.count("sequence_key").alias("records"),
            F.min("sequence_key").alias("first_key"),
            F.max("sequence_key").alias("last_key"),
            F.min(ARRIVAL).alias("first_arrival"),
            F.max(ARRIVAL).alias("last_arrival"),
        )
    )


def head_positions(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the position just after the highest sequence number in each listed shard."""
    head = F.max(F.struct("sequence_key", "sequence_number", ARRIVAL)).alias("head")
    heads = fetch.with_sequence_key(records).groupBy(SHARD).agg(head)
    after_head = F.when(
        F.isnotnull("head"),
        build_position(AFTER_SEQUENCE_NUMBER, F.col("head.sequence_number")),
    ).otherwise(build_position(TRIM_HORIZON))
    return with_position(listing.join(heads, SHARD, "left"), after_head).select(
        *SHARD, *POSITION, F.col("head")[ARRIVAL].alias("head_arrival")
    )


def seek_positions(
    records: DataFrame, listing: DataFrame, timestamp: datetime
) -> DataFrame:
    """Return each listed shard's latest position covering all arrivals at or after ``timestamp``.

    Arrival times can be out of sequence order, so it may also include some ``earlier_records``.
    """
    records = fetch.with_sequence_key(records)
    key = F.col("sequence_key")
    in_time_range = F.col(ARRIVAL) >= F.lit(timestamp)
    shard_bounds = stage(
        records.groupBy(SHARD).agg(
            F.min(F.when(in_time_range, key)).alias("seek_key"),
            F.max(key).alias("head_key"),
        )
    )
    seek_keys = shard_bounds.select(*SHARD, "seek_key").dropna()
    earlier_counts = (
        lookup_join(
            records.where(~in_time_range), seek_keys, SHARD, spread_by=["sequence_key"]
        )
        .where(key > F.col("seek_key"))
        .groupBy(SHARD)
        .count()
    )
    seek_position = (
        F.when(
            F.isnotnull("seek_key"),
            build_position(AT_SEQUENCE_NUMBER, sort_key_to_digits("seek_key")),
        )
        .when(~topology.is_open(), build_position(SHARD_END))
        .when(F.isnull("head_key"), build_position(TRIM_HORIZON))
        .otherwise(
            build_position(AFTER_SEQUENCE_NUMBER, sort_key_to_digits("head_key"))
        )
    )
    shards = listing.join(shard_bounds, SHARD, "left").join(
        earlier_counts, SHARD, "left"
    )
    return with_position(shards, seek_position).select(
        *SHARD, *POSITION, F.zeroifnull("count").alias("earlier_records")
    )


def get_next_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the sequence number and arrival time of each position's next record, if any."""
    first_record = F.min(F.struct("sequence_key", ARRIVAL))
    return (
        fetch.admitted(records, positions.select(_CONSUMER_POSITION_COLUMNS))
        .groupBy(CONSUMER_SHARD)
        .agg(
            sort_key_to_digits(first_record["sequence_key"]).alias(
                "next_sequence_number"
            ),
            first_record[ARRIVAL].alias("next_arrival"),
        )
    )


def compute_lag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute consumer lag per shard in records, bytes and milliseconds."""
    is_unread = fetch.is_at_or_after_position()
    next_arrival = F.min_by(ARRIVAL, F.when(is_unread, F.col("sequence_key")))
    lag_metrics = (
        fetch.join_positions(
            _replace_data_with_size(records),
            positions.select(_CONSUMER_POSITION_COLUMNS),
        )
        .groupBy(CONSUMER_SHARD)
        .agg(
            F.count_if(is_unread).alias("unread_records"),
            F.sum(F.when(is_unread, F.col("bytes"))).alias("unread_bytes"),
            millis_between(next_arrival, F.max(ARRIVAL)).alias("millis_behind_latest"),
        )
    )
    return (
        positions.select(CONSUMER_SHARD)
        .join(lag_metrics, CONSUMER_SHARD, "left")
        .fillna(0)
    )


def backlogs(
    records: DataFrame, positions: DataFrame, consumers: DataFrame
) -> DataFrame:
    """Summarize each consumer's backlog; records older than their ``cut_off`` count as expiring."""
    totals = (
        fetch.admitted(
            _replace_data_with_size(records),
            positions.select(*_CONSUMER_POSITION_COLUMNS, "cut_off"),
        )
        .groupBy("consumer_id")
        .agg(
            F.count("*").alias("backlog_records"),
            F.sum("bytes").alias("backlog_bytes"),
            F.min(ARRIVAL).alias("oldest_arrival"),
            F.count_if(F.col(ARRIVAL) < F.col("cut_off")).alias("expiring_records"),
        )
    )
    return consumers.select("consumer_id").join(totals, "consumer_id", "left").fillna(0)


def count_skipped_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the count and sequence number range of the stored records each position skips."""
    return (
        fetch.join_positions(records, positions.select(_CONSUMER_POSITION_COLUMNS))
        .where(~fetch.is_at_or_after_position())
        .groupBy(CONSUMER_SHARD)
        .agg(
            F.count("*").alias("skipped_records"),
            sort_key_to_digits(F.min("sequence_key")).alias("first_sequence_number"),
            sort_key_to_digits(F.max("sequence_key")).alias("last_sequence_number"),
        )
    )


def compute_batch_volumes(
    records: DataFrame, reads: DataFrame, batches: DataFrame
) -> DataFrame:
    """Compute the data volume read by each finished batch and its oldest record's wait time."""
    # Each shard has many short reads, so bin the range join by arrival hour. Matching each read to
    # the hours its sequence range overlaps means a record is only compared with its hour's reads.
    records = _replace_data_with_size(records).withColumn(
        "hour", period_index(ARRIVAL, SECONDS_PER_HOUR)
    )
    reads = reads.withColumns(position_bounds()).withColumnRenamed("last_key", "to_key")
    hourly_reads = stage(
        reads.join(summarize_record_ranges(records, "hour"), SHARD)
        .where(
            is_within_bounds("last_key", "last_arrival")
            & (F.col("first_key") <= F.col("to_key"))
        )
        .select(*CONSUMER_BATCH, *SHARD, "hour", "from_key", "from_millis", "to_key")
    )
    records = fetch.with_sequence_key(records)
    totals = (
        lookup_join(records, hourly_reads, [*SHARD, "hour"], spread_by=["sequence_key"])
        .where(
            fetch.is_at_or_after_position() & (F.col("sequence_key") <= F.col("to_key"))
        )
        .groupBy(CONSUMER_BATCH)
        .agg(
            F.count_distinct("shard_id").alias("shards"),
            F.count("*").alias("records"),
            F.sum("bytes").alias("data_bytes"),
            F.min(ARRIVAL).alias("oldest"),
        )
    )
    return batches.join(totals, CONSUMER_BATCH, "left").select(
        *CONSUMER_BATCH,
        *(
            F.zeroifnull(name).alias(name)
            for name in ("shards", "records", "data_bytes")
        ),
        millis_between("oldest", "finished_at").alias("max_wait_millis"),
    )


def evaluate_batch_triggers(
    consumers: DataFrame, checkpoint: DataFrame, listing: DataFrame, records: DataFrame
) -> DataFrame:
    """Return whether each consumer should start a batch, with the first matching reason."""
    trigger_flags = (
        checkpoint.withColumns(position_bounds())
        .join(summarize_record_ranges(records), SHARD, "left")
        .groupBy("consumer_id")
        .agg(
            F.bool_or(~is_active()).alias("shard_end"),
            F.bool_or(reconcile.is_lost()).alias("lost_shards"),
            F.bool_or(is_within_bounds("last_key", "last_arrival")).alias("new_data"),
        )
    )
    new_shard_counts = (
        reconcile.find_untracked_open_shards(checkpoint, listing)
        .groupBy("consumer_id")
        .count()
    )
    reason = (
        F.when(~F.col("avoid_empty_batches"), "avoidance_off")
        .when(F.isnull("shard_end"), "first_batch")
        .when(F.col("shard_end"), "shard_end")
        .when(F.col("count") > 0, "new_shards")
        .when(F.col("lost_shards"), "lost_shards")
        .when(F.col("new_data"), "new_data")
        .otherwise("idle")
    )
    return (
        consumers.join(trigger_flags, "consumer_id", "left")
        .join(new_shard_counts, "consumer_id", "left")
        .select(
            "consumer_id",
            (reason != "idle").alias("start_batch"),
            reason.alias("reason"),
        )
    )


def _replace_data_with_size(records: DataFrame) -> DataFrame:
    """Replace ``data`` with its size in bytes to avoid shuffling payloads."""
    return records.withColumn("bytes", F.length("data")).drop("data")

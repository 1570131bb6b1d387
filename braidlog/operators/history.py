"""Ordering and retention of log records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog.functions.clock import SECONDS_PER_HOUR
from braidlog.functions.numbers import sort_key_to_digits
from braidlog.operators import topology
from braidlog.operators.fetch import with_sequence_key
from braidlog.operators.lookup import lookup_join
from braidlog.operators.ordering import (
    max_before,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from braidlog.operators.unpacking import unpack
from braidlog.schemas import ARRIVAL, SHARD
from braidlog.sources.scratch import stage

DEFAULT_RETENTION_HOURS = 24


def with_shard_ordinal(records: DataFrame) -> DataFrame:
    """Return each record's ``ordinal`` in its shard and whether it arrived before a predecessor."""
    aggregated = with_running_aggregates(
        with_sequence_key(records),
        SHARD,
        ["sequence_key"],
        before=sum_before(F.lit(1)),
        latest_before=max_before(F.col(ARRIVAL)),
    )
    return aggregated.select(
        *SHARD,
        "sequence_number",
        (F.col("before") + 1).alias("ordinal"),
        ARRIVAL,
        F.coalesce(F.col("latest_before") > F.col(ARRIVAL), F.lit(False)).alias(
            "arrived_early"
        ),
    )


def rank_within_partition_key(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Rank user records within each partition key, ordering parent shards first."""
    columns = [*SHARD, "sequence_number", "sub_sequence", "partition_key"]
    generations = stage(topology.compute_generations(listing))
    df = unpack(records).select(columns)
    df = lookup_join(
        df, generations, SHARD, "left", spread_by=["sequence_number"], like=records
    )
    df = with_sequence_key(stage(df.fillna({"generation": 0})))
    order_cols = ["generation", "shard_id", "sequence_key", "sub_sequence"]
    ranked = with_row_number(
        df, ["stream_name", "partition_key"], order_cols, "key_ordinal"
    )
    return ranked.select(*columns, "generation", "key_ordinal")


def cut_off(now: datetime) -> Column:
    """Return ``now`` minus ``retention_hours``; records that arrived earlier have expired."""
    hours = F.coalesce("retention_hours", F.lit(DEFAULT_RETENTION_HOURS)).cast("long")
    return F.timestamp_micros(
        F.unix_micros(F.lit(now)) - hours * (SECONDS_PER_HOUR * 1_000_000)
    )


def compute_trim_horizons(
    records: DataFrame, catalog: DataFrame, now: datetime
) -> DataFrame:
    """Compute each shard's size and ``horizon``, the sort key of its first unexpired record."""
    record_sizes = with_sequence_key(records).select(
        *SHARD, "sequence_key", ARRIVAL, F.length("data").alias("bytes")
    )
    retention = catalog.select("stream_name", "retention_hours")
    is_unexpired = F.col(ARRIVAL) >= cut_off(now)
    return (
        lookup_join(
            record_sizes, retention, ["stream_name"], "left", spread_by=["sequence_key"]
        )
        .groupBy(SHARD)
        .agg(
            F.min(F.when(is_unexpired, F.col("sequence_key"))).alias("horizon"),
            F.count("*").alias("records"),
            F.sum("bytes").alias("bytes"),
        )
    )


def trim_records(records: DataFrame, shard_horizons: DataFrame) -> DataFrame:
    """Keep all records at or after their shard's trim horizon, even expired ones, to avoid gaps."""
    non_null_horizons = shard_horizons.select(*SHARD, "horizon").dropna()
    return (
        lookup_join(
            with_sequence_key(records),
            non_null_horizons,
            SHARD,
            spread_by=["sequence_key"],
        )
        .where(F.col("sequence_key") >= F.col("horizon"))
        .select(records.columns)
    )


def build_trim_report(shard_horizons: DataFrame, trimmed: DataFrame) -> DataFrame:
    """Report records and bytes removed per shard by comparing the log before and after trimming."""
    retained_totals = trimmed.groupBy(SHARD).agg(
        F.count("*").alias("kept_records"), F.sum(F.length("data")).alias("kept_bytes")
    )
    return (
        shard_horizons.join(retained_totals, SHARD, "left")
        .fillna(0)
        .select(
            *SHARD,
            (F.col("records") - F.col("kept_records")).alias("removed_records"),
            "kept_records",
            (F.col("bytes") - F.col("kept_bytes")).alias("removed_bytes"),
            sort_key_to_digits("horizon").alias("horizon_sequence_number"),
        )
    )

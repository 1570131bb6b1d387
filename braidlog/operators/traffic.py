"""Exact traffic metrics, and shard split and merge recommendations based on them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from braidlog.functions.clock import SECONDS_PER_MINUTE, period_start
from braidlog.functions.numbers import hash_key_to_digits, shift_hash_key
from braidlog.operators.lookup import lookup_join
from braidlog.operators.ordering import sum_before, with_running_aggregates
from braidlog.operators.routing import join_open_shards
from braidlog.operators.topology import is_open
from braidlog.schemas import ARRIVAL, SHARD
from braidlog.sources.scratch import stage


def find_hot_keys(user_records: DataFrame, top_n: int) -> DataFrame:
    """Return each stream's ``top_n`` partition keys by user record count."""
    key_stats = stage(
        user_records.groupBy("stream_name", "partition_key").agg(
            F.count("*").alias("user_records"),
            F.sum(F.length("data")).alias("payload_bytes"),
            F.count_distinct("shard_id").alias("shards"),
        )
    )
    totals = key_stats.groupBy("stream_name").agg(F.sum("user_records").alias("total"))
    # Spark applies the rank limit before the shuffle, so no task receives all of a stream's keys.
    rank_window = Window.partitionBy("stream_name").orderBy(
        F.desc("user_records"), "partition_key"
    )
    return (
        key_stats.withColumn("key_rank", F.row_number().over(rank_window))
        .where(F.col("key_rank") <= top_n)
        .join(totals, "stream_name")
        .select(
            "stream_name",
            "key_rank",
            "partition_key",
            "user_records",
            "payload_bytes",
            "shards",
            (F.col("user_records") / F.col("total")).alias("share"),
        )
    )


def compute_peak_throughput(records: DataFrame) -> DataFrame:
    """Compute each shard's totals, share of the stream's records and peak minute by bytes."""
    minute_stats = records.groupBy(
        *SHARD, period_start(ARRIVAL, SECONDS_PER_MINUTE).alias("minute")
    ).agg(F.count("*").alias("records"), F.sum(F.length("data")).alias("bytes"))
    peak = F.max(F.struct("bytes", -F.unix_seconds("minute"), "minute", "records"))
    shard_stats = stage(
        minute_stats.groupBy(SHARD).agg(
            F.sum("records").alias("records"),
            F.sum("bytes").alias("data_bytes"),
            peak.alias("peak"),
            F.count("*").alias("active_minutes"),
        )
    )
    totals = shard_stats.groupBy("stream_name").agg(F.sum("records").alias("total"))
    return shard_stats.join(totals, "stream_name").select(
        *SHARD,
        "records",
        "data_bytes",
        (F.col("records") / F.col("total")).alias("record_share"),
        F.col("peak.minute").alias("peak_minute"),
        F.col("peak.bytes").alias("peak_bytes"),
        F.col("peak.records").alias("peak_records"),
        "active_minutes",
    )


def find_split_points(user_records: DataFrame, listing: DataFrame) -> DataFrame:
    """Find the observed hash key that splits each open shard's traffic most evenly."""
    key_counts = stage(
        join_open_shards(_count_by_hash_key(user_records), listing, ["hash_key"])
    )
    below = F.col("below")
    above = F.col("total") - F.col("below")
    candidate = F.struct(F.abs(below - above), "hash_key", below, above.alias("above"))
    return (
        _with_cumulative_counts(key_counts, SHARD)
        .where(below > 0)
        .groupBy(SHARD)
        .agg(F.min(candidate).alias("best"))
        .select(
            *SHARD,
            hash_key_to_digits("best.hash_key").alias("split_hash_key"),
            F.col("best.below").alias("lower_records"),
            F.col("best.above").alias("upper_records"),
        )
    )


def compute_balanced_boundaries(user_records: DataFrame, num_shards: int) -> DataFrame:
    """Compute the hash keys that split each stream's traffic evenly into ``num_shards`` ranges.

    These are exact quantiles over the per-key counts. Quantile sketches use 64-bit numbers and
    lack the precision to represent a hot key, which a boundary must match exactly.
    """
    key_counts = _with_cumulative_counts(
        _count_by_hash_key(user_records), ["stream_name"]
    )

    def get_quantile_index(record_count):
        return F.call_function("div", record_count * num_shards, F.col("total")).cast(
            "int"
        )

    first_boundary = get_quantile_index(F.col("below")) + 1
    last_boundary = F.least(
        get_quantile_index(F.col("below") + F.col("records")), F.lit(num_shards - 1)
    )
    return key_counts.where(first_boundary <= last_boundary).select(
        "stream_name",
        F.explode(F.sequence(first_boundary, last_boundary)).alias("boundary_no"),
        hash_key_to_digits("hash_key").alias("hash_key"),
        F.col("total").alias("user_records"),
    )


def find_merge_candidates(
    records: DataFrame, listing: DataFrame, day: datetime
) -> DataFrame:
    """Find adjacent open shards whose combined load on ``day`` is below the stream's shard mean."""
    arrival = F.col(ARRIVAL)
    day_records = records.where(
        (arrival >= F.lit(day)) & (arrival < F.lit(day + timedelta(days=1)))
    )
    shard_loads = stage(
        listing.where(is_open())
        .join(day_records.groupBy(SHARD).count(), SHARD, "left")
        .select(
            *SHARD,
            "starting_hash_key",
            "ending_hash_key",
            F.zeroifnull("count").alias("load"),
        )
    )
    stream_totals = shard_loads.groupBy("stream_name").agg(
        F.count("*").alias("open_shards"), F.sum("load").alias("total")
    )
    shard_struct = F.struct("*")
    lower = shard_loads.select(
        "stream_name",
        shift_hash_key("ending_hash_key", 1).alias("seam"),
        shard_struct.alias("lower"),
    )
    upper = shard_loads.select(
        "stream_name",
        F.col("starting_hash_key").alias("seam"),
        shard_struct.alias("upper"),
    )
    combined_load = F.col("lower.load") + F.col("upper.load")
    return (
        lower.join(upper, ["stream_name", "seam"])
        .join(stream_totals, "stream_name")
        .where(combined_load * F.col("open_shards") < F.col("total"))
        .select(
            "stream_name",
            F.col("lower.shard_id").alias("lower_shard_id"),
            F.col("upper.shard_id").alias("upper_shard_id"),
            combined_load.alias("combined_records"),
            "lower.starting_hash_key",
            "upper.ending_hash_key",
        )
    )


def _count_by_hash_key(user_records: DataFrame) -> DataFrame:
    return stage(
        user_records.groupBy("stream_name", "hash_key").agg(
            F.count("*").alias("records")
        )
    )


def _with_cumulative_counts(key_counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add each group's record count at lower hash keys (``below``) and overall (``total``)."""
    totals = key_counts.groupBy(group_cols).agg(F.sum("records").alias("total"))
    key_counts = with_running_aggregates(
        key_counts, group_cols, ["hash_key"], below=sum_before(F.col("records"))
    )
    return lookup_join(key_counts, totals, group_cols, spread_by=["hash_key"])

"""Bounded-size sketches for approximate distinct counts, quantiles and heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from braidlog.functions.clock import utc_day
from braidlog.schemas import ARRIVAL
from braidlog.sources.scratch import stage

HEAVY_HITTERS_SCHEMA = """
    stream_name string, stream_total bigint,
    counters array<struct<partition_key: string, records: bigint>>"""

# 2^14 registers give a standard error of 0.8 percent; small sets are stored sparsely.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_daily_key_sketches(user_records: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of partition keys and a record count per stream and day."""
    # Hash the keys first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("partition_key"), _HLL_LOG_REGISTERS)
    return user_records.groupBy("stream_name", utc_day(ARRIVAL).alias("day")).agg(
        F.count("*").alias("user_records"), sketch.alias("sketch")
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per stream and day, plus a per-stream rollup with a null ``day``."""
    grouped = sketches.groupingSets(
        [["stream_name", "day"], ["stream_name"]], "stream_name", "day"
    )
    return grouped.agg(
        F.sum("user_records").alias("user_records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
    )


def estimate_payload_sizes(records: DataFrame) -> DataFrame:
    """Return each stream's approximate p50, p95 and p99 payload sizes and the exact maximum."""
    percentiles = (50, 95, 99)
    payload_size = F.length("data")
    quantiles = F.percentile_approx(
        payload_size, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return records.groupBy("stream_name").agg(
        F.count("*").alias("records"),
        *(
            quantiles[index].alias(f"p{percentile}_bytes")
            for index, percentile in enumerate(percentiles)
        ),
        F.max(payload_size).alias("max_bytes"),
    )


def update_heavy_hitters(
    summary: DataFrame, records: DataFrame, max_counters: int
) -> DataFrame:
    """Merge ``records`` into a Misra-Gries summary with at most ``max_counters`` keys per stream.

    Counters never overestimate, and underestimate by at most ``stream_total / (max_counters + 1)``,
    regardless of how the records are batched (Agarwal et al., Mergeable Summaries, 2012).
    """
    existing_counters = summary.select(
        "stream_name", F.inline("counters"), F.lit(0).alias("new")
    )
    counts = stage(
        records.select("stream_name", "partition_key")
        .withColumns({"records": F.lit(1), "new": F.lit(1)})
        .unionByName(existing_counters)
        .groupBy("stream_name", "partition_key")
        .agg(F.sum("records").alias("records"), F.sum("new").alias("new"))
    )
    totals = (
        summary.select("stream_name", "stream_total")
        .union(counts.select("stream_name", "new"))
        .groupBy("stream_name")
        .agg(F.sum("stream_total").alias("stream_total"))
    )
    stream_window = Window.partitionBy("stream_name")
    rank = F.row_number().over(
        stream_window.orderBy(F.desc("records"), "partition_key")
    )
    max_evicted_count = F.max(
        F.when(F.col("rank") > max_counters, F.col("records"))
    ).over(stream_window)
    retained_counters = (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= max_counters + 1)
        .withColumn("records", F.col("records") - F.zeroifnull(max_evicted_count))
        .where(F.col("records") > 0)
        .groupBy("stream_name")
        .agg(F.collect_list(F.struct("partition_key", "records")).alias("counters"))
    )
    return totals.join(retained_counters, "stream_name", "left")


def get_heavy_hitters(summary: DataFrame, min_percent: int) -> DataFrame:
    """Return keys whose estimated share of their stream's records is at least ``min_percent``."""
    return (
        summary.select("stream_name", F.inline("counters"), "stream_total")
        .where(F.col("records") * 100 >= F.col("stream_total") * min_percent)
        .withColumnRenamed("records", "estimated_records")
    )

"""Capacity planning jobs: load distribution, resharding recommendations and traffic forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from braidlog.operators import rhythms, sketches, traffic
from braidlog.operators.unpacking import unpack
from braidlog.plans.fleet import LISTED_AT, Fleet

LAST_DAY = LISTED_AT - timedelta(days=1)


def hot_partition_keys(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Find each stream's hottest partition keys, the usual cause of an overloaded shard."""
    return traffic.find_hot_keys(unpack(Fleet(spark, data_dir).records), top)


def shard_peak_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shard's load, share of stream traffic and peak minute."""
    return traffic.compute_peak_throughput(Fleet(spark, data_dir).records)


def shard_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hash key that splits each open shard's traffic most evenly."""
    fleet = Fleet(spark, data_dir)
    return traffic.find_split_points(unpack(fleet.records), fleet.listing)


def shard_merge_candidates(
    spark: SparkSession, data_dir: str, day: datetime = LAST_DAY
) -> DataFrame:
    """Find adjacent open shards whose traffic on ``day`` was low enough to merge them."""
    fleet = Fleet(spark, data_dir)
    return traffic.find_merge_candidates(fleet.records, fleet.listing, day)


def approx_balanced_ranges(
    spark: SparkSession, data_dir: str, shards: int = 8
) -> DataFrame:
    """Compute hash key boundaries that balance each stream's traffic across ``shards`` shards."""
    return traffic.compute_balanced_boundaries(
        unpack(Fleet(spark, data_dir).records), shards
    )


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate each stream's daily and overall key cardinality from stored daily ``sketches``."""
    fleet = Fleet(spark, data_dir)
    folder = fleet.edition(work_dir, "stream_records") / "sketches"
    daily_sketches = folder.write_once(
        lambda: sketches.build_daily_key_sketches(unpack(fleet.records))
    )
    return sketches.estimate_distinct_keys(daily_sketches)


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stream's median and tail record sizes, for sizing batches and shards."""
    return sketches.estimate_payload_sizes(Fleet(spark, data_dir).records)


def traffic_forecast(
    spark: SparkSession, data_dir: str, day: datetime = LAST_DAY, training_days: int = 6
) -> DataFrame:
    """Forecast each stream's hourly record counts for ``day`` from the preceding days."""
    return rhythms.forecast_day(Fleet(spark, data_dir).records, day, training_days)


def stream_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, least_records: int = 50
) -> DataFrame:
    """Cluster streams by daily traffic profile to find those that can share a scaling schedule."""
    return rhythms.cluster_profiles(
        Fleet(spark, data_dir).records, clusters, least_records
    )


def traffic_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly traffic against each stream's baseline for stalls, spikes and retry storms."""
    return rhythms.score_anomalies(Fleet(spark, data_dir).records)


def watched_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic anomaly scores for the high-volume streams monitored over a longer period."""
    return rhythms.score_anomalies(Fleet(spark, data_dir).read("watched_records"))

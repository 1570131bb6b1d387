"""Jobs for aggregated records: frames that pack many user records into one stored record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog.operators import packing, routing, unpacking
from braidlog.plans.fleet import Fleet
from braidlog.schemas import USER_RECORD
from braidlog.sources.scratch import stage


def aggregate_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as plain, a frame or a frame with a bad checksum, without decoding."""
    return unpacking.classify_records(Fleet(spark, data_dir).records)


def deaggregate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user record with its sub-sequence number and effective hash key."""
    return unpacking.unpack(Fleet(spark, data_dir).records).select(
        "stream_name",
        *USER_RECORD,
        "aggregated",
        F.col("hash_key").alias("effective_hash_key")
    )


def deaggregate_hash_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaggregate records, dropping frames that contain a key outside their shard's hash range.

    Producers resend the records of such frames after resharding, so they would be double-counted.
    """
    fleet = Fleet(spark, data_dir)
    user_records = unpacking.unpack_within_range(fleet.records, fleet.listing)
    return user_records.select("stream_name", *USER_RECORD)


def corrupt_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List corrupt frames with the failure reason; consumers receive each as one opaque record."""
    return unpacking.find_corrupt_frames(Fleet(spark, data_dir).records)


def aggregation_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored records saved by aggregation and its byte overhead for each stream."""
    return unpacking.compute_aggregation_savings(Fleet(spark, data_dir).records)


def aggregate_pack_frames(
    spark: SparkSession, data_dir: str, frame_rows: int = 50
) -> DataFrame:
    """Pack each shard's accepted sink rows, in order, into frames of ``frame_rows`` rows."""
    fleet = Fleet(spark, data_dir)
    validated = routing.ShardRouter(fleet.listing).check(fleet.sink_rows, ["row_id"])
    accepted = validated.where(routing.is_accepted())
    return packing.pack_by_count(stage(accepted), "row_id", frame_rows)

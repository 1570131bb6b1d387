"""Deaggregation of stored records into user records.

Deaggregation is a narrow transformation: it needs no shuffle, preserves record order, and works on
both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog.functions import frames
from braidlog.functions.numbers import hash_key_to_hex
from braidlog.operators.columns import evaluate_once
from braidlog.operators.lookup import lookup_join
from braidlog.schemas import SHARD


def unpack(records: DataFrame) -> DataFrame:
    """Deaggregate into one row per user record, with its own ``partition_key`` and ``data``.

    Adds ``sub_sequence``, ``aggregated`` and the effective ``hash_key``; other columns are kept.
    Anything but a valid frame passes through intact, so corruption never drops or splits a record.
    """
    return _explode_user_records(records, frames.decode_frame("data")["records"])


def unpack_within_range(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Like :func:`unpack`, but drop frames with any sub-record outside the shard's hash range."""
    ranges = listing.select(
        *SHARD,
        hash_key_to_hex("starting_hash_key").alias("lowest"),
        hash_key_to_hex("ending_hash_key").alias("highest"),
    )
    records_with_ranges = lookup_join(
        records, ranges, SHARD, "left", spread_by=["sequence_number"]
    )
    sub_records = frames.decode_frame("data")["records"]
    any_out_of_range = F.exists(
        sub_records,
        lambda sub: ~_hash_key(sub).between(F.col("lowest"), F.col("highest")),
    )
    valid_sub_records = F.when(any_out_of_range, F.array()).otherwise(sub_records)
    return _explode_user_records(records_with_ranges, valid_sub_records).drop(
        "lowest", "highest"
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Return each record's size and ``kind``, which is determined from its envelope alone."""
    kind = (
        F.when(frames.is_frame("data"), "frame")
        .when(frames.has_envelope("data"), "bad_checksum")
        .otherwise("plain")
    )
    return records.select(
        *SHARD,
        "sequence_number",
        kind.alias("kind"),
        F.length("data").alias("data_bytes"),
    )


def find_corrupt_frames(records: DataFrame) -> DataFrame:
    """Return records that have the frame magic bytes but cannot be decoded, with the ``reason``."""
    reason = (
        F.when(~frames.has_envelope("data"), "too_short")
        .when(~frames.is_frame("data"), "bad_checksum")
        .otherwise(frames.decode_frame("data")["fault"])
    )
    return (
        evaluate_once(records.where(frames.has_magic("data")), "reason", reason)
        .where(F.isnotnull("reason"))
        .select(*SHARD, "sequence_number", "reason", "partition_key", "data")
    )


def user_record_count(data: Column | str) -> Column:
    """Return the number of user records in a stored record."""
    return F.coalesce(frames.sub_record_count(data), F.lit(1))


def compute_aggregation_savings(records: DataFrame) -> DataFrame:
    """Compute each stream's record and byte counts before and after deaggregation."""
    sub_records = F.col("subs")
    stored_bytes = F.length("data")
    payload_bytes = F.aggregate(
        sub_records, F.lit(0), lambda acc, sub: acc + F.length(sub["data"])
    )
    return (
        records.withColumn("subs", frames.decode_frame("data")["records"])
        .groupBy("stream_name")
        .agg(
            F.count("*").alias("records"),
            F.count(sub_records).alias("sound_frames"),
            F.sum(F.coalesce(F.array_size(sub_records), F.lit(1))).alias(
                "user_records"
            ),
            F.sum(stored_bytes).alias("stored_bytes"),
            F.sum(F.coalesce(payload_bytes, stored_bytes)).alias("payload_bytes"),
        )
        .withColumn("user_records_per_record", F.col("user_records") / F.col("records"))
    )


def _explode_user_records(records: DataFrame, sub_records: Column) -> DataFrame:
    """Explode ``sub_records`` into rows, falling back to the original record when it is null."""
    passthrough_cols = [
        name for name in records.columns if name not in ("partition_key", "data")
    ]
    original_record = F.struct(
        F.col("partition_key").cast("binary").alias("key"),
        "data",
        F.lit(None).cast("string").alias("hash_key"),
    )
    sub = F.col("sub")
    return (
        # Project first: in the same select as the generator, a frame is decoded per sub-record.
        records.withColumns(
            {"subs": sub_records, "aggregated": sub_records.isNotNull()}
        )
        .select(
            *passthrough_cols,
            "aggregated",
            F.posexplode(F.coalesce("subs", F.array(original_record))).alias(
                "sub_sequence", "sub"
            ),
        )
        .withColumns(
            {
                "partition_key": _key(sub),
                "data": sub["data"],
                "hash_key": _hash_key(sub),
            }
        )
        .drop("sub")
    )


def _key(sub_record: Column) -> Column:
    return F.make_valid_utf8(sub_record["key"].cast("string"))


def _hash_key(sub_record: Column) -> Column:
    return F.coalesce(sub_record["hash_key"], F.md5(_key(sub_record)))

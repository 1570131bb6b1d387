"""Route rows to shards by partition key and validate them against stream limits."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from braidlog.functions.numbers import hash_key_to_hex
from braidlog.operators.lookup import can_broadcast, lookup_join
from braidlog.operators.topology import is_open
from braidlog.sources.scratch import stage

# Per-record limits enforced by a stream.
MAX_KEY_CHARACTERS = 256
MAX_DATA_BYTES = 1_048_576

_SHARDS_PER_BUCKET = 4
# Maximum number of open shards to match with an inline expression instead of a join.
_MAX_INLINE_SHARDS = 16


class ShardRouter:
    """Routes rows using a shard listing that is prepared once and reused across batches.

    ``spread_by`` always names columns whose values vary among rows with the same partition key.
    """

    def __init__(self, listing: DataFrame):
        self._first_shards = listing.where(is_open()).take(_MAX_INLINE_SHARDS + 1)
        needs_join = len(self._first_shards) > _MAX_INLINE_SHARDS
        self._ranges = (
            stage(_resolve_range_overlaps(_bucket_shard_ranges(listing)))
            if needs_join
            else None
        )

    @cached_property
    def shuffles(self) -> bool:
        """Whether routing requires a shuffle because the listing is too large to broadcast."""
        return self._ranges is not None and not can_broadcast(self._ranges)

    def route(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add the partition key's ``hash_key`` and the matching ``shard_id`` (null if unmatched).

        Open ranges can overlap if a listing races with a split; the highest (newest) ID is used.
        """
        df = df.withColumn("hash_key", F.md5("partition_key"))
        if self._ranges is None:
            return df.withColumn("shard_id", _find_matching_shard(self._first_shards))
        return _join_ranges(df, self._ranges, "left", spread_by)

    def check(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Validate rows, adding ``shard_id`` and a rejection ``reason`` (null if valid)."""
        key, data = F.col("partition_key"), F.col("data")
        reason = (
            F.when(key.isNull(), "null_key")
            .when(key == "", "empty_key")
            .when(F.length(key) > MAX_KEY_CHARACTERS, "long_key")
            .when(data.isNull(), "null_data")
            .when(F.length(data) > MAX_DATA_BYTES, "large_data")
            .when(F.isnull("shard_id"), "no_shard")
        )
        return self.route(df, spread_by).withColumn("reason", reason).drop("hash_key")


def is_accepted() -> Column:
    """Return whether a row passed validation in :meth:`ShardRouter.check`."""
    return F.isnull("reason")


def join_open_shards(
    df: DataFrame, listing: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Join each row to every open shard in its stream whose range contains its ``hash_key``."""
    return _join_ranges(df, stage(_bucket_shard_ranges(listing)), "inner", spread_by)


def _bucket_shard_ranges(listing: DataFrame) -> DataFrame:
    """Explode each open shard's range [``lowest``, ``beyond``) into one row per bucket (``cell``).

    Comparing each row with every shard of its stream would be most expensive for the busiest
    streams. Instead, each stream's key space is split into equal-width buckets of a few shards
    each, and a row is compared only with the ranges that overlap its bucket.
    """
    shards = listing.where(is_open())
    num_buckets = F.ceil(F.count("*") / _SHARDS_PER_BUCKET).alias("cells")
    return (
        shards.join(shards.groupBy("stream_name").agg(num_buckets), "stream_name")
        .select(
            "stream_name",
            "cells",
            "shard_id",
            hash_key_to_hex("starting_hash_key").alias("lowest"),
            # The suffix gives an exclusive bound that sorts between the ending key and the next.
            F.concat(hash_key_to_hex("ending_hash_key"), F.lit("+")).alias("beyond"),
        )
        .withColumn(
            "cell",
            F.explode(F.sequence(_hash_bucket("lowest"), _hash_bucket("beyond"))),
        )
    )


def _resolve_range_overlaps(ranges: DataFrame) -> DataFrame:
    """Split ranges into disjoint intervals per bucket, each with its highest covering shard ID."""
    bucket_cols = ["stream_name", "cells", "cell"]
    bucket_ranges = F.collect_list(F.struct("lowest", "beyond", "shard_id")).alias(
        "nearby"
    )
    boundaries = F.sort_array(F.array_union("nearby.lowest", "nearby.beyond"))
    start_key = F.col("lowest")
    covering_shards = F.filter(
        "nearby",
        lambda shard: (shard["lowest"] <= start_key) & (start_key < shard["beyond"]),
    )
    return (
        ranges.groupBy(bucket_cols)
        .agg(bucket_ranges)
        .withColumn("edges", boundaries)
        .select("*", F.posexplode("edges").alias("place", "lowest"))
        .select(
            *bucket_cols,
            F.array_max(covering_shards["shard_id"]).alias("shard_id"),
            "lowest",
            F.get("edges", F.col("place") + 1).alias("beyond"),
        )
        .dropna()
    )


def _join_ranges(
    df: DataFrame, ranges: DataFrame, how: str, spread_by: Sequence[str]
) -> DataFrame:
    bucket_counts = (
        ranges.where(F.col("cells") > 1).select("stream_name", "cells").distinct()
    )
    df = lookup_join(df, bucket_counts, ["stream_name"], "left", spread_by=spread_by)
    df = df.withColumn("cell", _hash_bucket("hash_key")).drop("cells")
    in_range = (F.col("lowest") <= F.col("hash_key")) & (
        F.col("hash_key") < F.col("beyond")
    )
    joined = lookup_join(
        df, ranges, ["stream_name", "cell"], how, spread_by=spread_by, where=in_range
    )
    return joined.drop("cells", "cell", "lowest", "beyond")


def _find_matching_shard(shards: list[Row]) -> Column:
    def match_shard(shard: Row) -> Column:
        bounds = (
            f"{int(key):032x}"
            for key in (shard.starting_hash_key, shard.ending_hash_key)
        )
        is_match = (F.col("stream_name") == shard.stream_name) & F.col(
            "hash_key"
        ).between(*bounds)
        return F.when(is_match, shard.shard_id)

    newest_first = sorted(shards, key=lambda shard: shard.shard_id, reverse=True)
    return F.coalesce(*map(match_shard, newest_first), F.lit(None).cast("string"))


def _hash_bucket(hex_key_col: str) -> Column:
    leading_bits = F.conv(F.substring(hex_key_col, 1, 8), 16, 10).cast("long")
    return F.zeroifnull(F.shiftright(F.col("cells") * leading_bits, 32))

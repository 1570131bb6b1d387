"""Create shard listings and apply shard splits and merges."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from braidlog import schemas
from braidlog.errors import ListingError
from braidlog.functions.numbers import HASH_KEY_COUNT, to_sort_key
from braidlog.operators.ordering import with_row_number
from braidlog.operators.topology import is_open
from braidlog.sources.scratch import stage

# Shard ID format: a prefix followed by a zero-padded number.
_ID_PREFIX = "shardId-"
_ID_DIGITS = 12


def shard_id(number: int) -> str:
    """Format a shard number as a shard ID."""
    return f"{_ID_PREFIX}{number:0{_ID_DIGITS}d}"


def build_uniform_listing(streams: DataFrame, num_shards: int) -> DataFrame:
    """Build a listing with ``num_shards`` open shards per stream, with equal hash key ranges."""
    if num_shards < 1:
        raise ListingError(f"A stream needs at least one shard, not {num_shards}")
    boundaries = [
        HASH_KEY_COUNT * index // num_shards for index in range(num_shards + 1)
    ]
    ranges = F.arrays_zip(
        _texts(map(shard_id, range(num_shards))).alias("shard_id"),
        _texts(boundaries[:-1]).alias("starting_hash_key"),
        _texts(boundary - 1 for boundary in boundaries[1:]).alias("ending_hash_key"),
    )
    shards = streams.select(
        "stream_name", F.inline(ranges), F.lit("0").alias("starting_sequence_number")
    )
    return _listing(streams, []).limit(0).unionByName(shards, allowMissingColumns=True)


def reset_sequence_numbers(listing: DataFrame) -> DataFrame:
    """Reset the listing's sequence numbers to zero for use in a new, empty log."""
    return listing.withColumns(
        {
            "starting_sequence_number": F.lit("0"),
            "ending_sequence_number": F.when(~is_open(), "0"),
        }
    )


def assign_uniform_shards(user_records: DataFrame, shard_bits: int) -> DataFrame:
    """Assign each user record to one of 2^``shard_bits`` shards, with a per-shard ``ordinal``.

    Records are ordered by arrival time, then by original position, which is kept in ``source_*``.
    """
    leading_bits = F.conv(F.substring("hash_key", 1, 8), 16, 10).cast("long")
    shard_number = F.shiftright(leading_bits, 32 - shard_bits).cast("string")
    reassigned = user_records.select(
        "stream_name",
        F.col("shard_id").alias("source_shard_id"),
        F.col("sequence_number").alias("source_sequence_number"),
        F.col("sub_sequence").alias("source_sub_sequence"),
        F.concat(F.lit(_ID_PREFIX), F.lpad(shard_number, _ID_DIGITS, "0")).alias(
            "shard_id"
        ),
        "partition_key",
        schemas.ARRIVAL,
        "data",
    )
    reassigned = stage(reassigned).withColumn(
        "source_key", to_sort_key("source_sequence_number")
    )
    order_cols = [
        schemas.ARRIVAL,
        "source_key",
        "source_shard_id",
        "source_sub_sequence",
    ]
    return with_row_number(reassigned, schemas.SHARD, order_cols, "ordinal").drop(
        "source_key"
    )


def split_shard(
    listing: DataFrame, stream: str, shard: str, hash_key: int, sequence_number: int
) -> DataFrame:
    """Close a shard at ``sequence_number`` and split it; the upper child starts at ``hash_key``."""
    ((start_key, end_key),) = _get_open_ranges(listing, stream, [shard])
    if not start_key < hash_key <= end_key:
        raise ListingError(
            f"Hash key {hash_key} does not divide {shard} of stream {stream}"
        )
    child_ranges = [(start_key, hash_key - 1), (hash_key, end_key)]
    return _replace_with_child_shards(
        listing, stream, [shard], child_ranges, sequence_number
    )


def merge_shards(
    listing: DataFrame,
    stream: str,
    shard: str,
    adjacent_shard: str,
    sequence_number: int,
) -> DataFrame:
    """Close two adjacent shards at ``sequence_number`` and merge them into one child shard."""
    lower, upper = _get_open_ranges(listing, stream, [shard, adjacent_shard])
    if lower[1] + 1 != upper[0]:
        raise ListingError(
            f"{shard} and {adjacent_shard} of stream {stream} are no neighbours"
        )
    return _replace_with_child_shards(
        listing,
        stream,
        [shard, adjacent_shard],
        [(lower[0], upper[1])],
        sequence_number,
    )


def _get_open_ranges(
    listing: DataFrame, stream: str, shard_ids: list[str]
) -> list[tuple[int, int]]:
    open_shards = listing.where(_is_in_shards(stream, shard_ids) & is_open()).take(
        len(shard_ids)
    )
    if len(open_shards) < len(shard_ids):
        raise ListingError(
            f"Stream {stream} does not have the open shards {', '.join(shard_ids)}"
        )
    return sorted(
        (int(row.starting_hash_key), int(row.ending_hash_key)) for row in open_shards
    )


def _replace_with_child_shards(
    listing: DataFrame,
    stream: str,
    parent_ids: list[str],
    child_ranges: list[tuple[int, int]],
    number: int,
) -> DataFrame:
    last_id = (
        listing.where(F.col("stream_name") == stream).agg(F.max("shard_id")).first()[0]
    )
    next_index = int(last_id.removeprefix(_ID_PREFIX)) + 1
    parent_id, adjacent_parent_id = [*parent_ids, None][:2]
    children = [
        Row(
            stream,
            shard_id(index),
            parent_id,
            adjacent_parent_id,
            str(low),
            str(high),
            str(number + 1),
            None,
        )
        for index, (low, high) in enumerate(child_ranges, next_index)
    ]
    ending_sequence = F.when(_is_in_shards(stream, parent_ids), str(number)).otherwise(
        F.col("ending_sequence_number")
    )
    updated_listing = listing.withColumn("ending_sequence_number", ending_sequence)
    return updated_listing.unionByName(_listing(listing, children))


def _is_in_shards(stream: str, shard_ids: list[str]) -> Column:
    return (F.col("stream_name") == stream) & F.col("shard_id").isin(shard_ids)


def _listing(reference_df: DataFrame, rows: list[Row]) -> DataFrame:
    return reference_df.sparkSession.createDataFrame(rows, schemas.LISTING).coalesce(1)


def _texts(values) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",")

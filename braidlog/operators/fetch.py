"""Fetch stored records starting from shard positions.

``positions`` has one row per reader and shard; its other columns are passed through to the records.
A *read* is a position with a ``last_key``, the sort key of its inclusive upper bound. Upper bounds
are planned before anything is delivered, so rerunning a read returns the same records.

Passing a precomputed ``extent`` (the positions' table stats by stream and shard) saves a scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from braidlog.functions.numbers import to_sort_key
from braidlog.functions.positions import is_within_bounds, position_bounds
from braidlog.operators.lookup import table_stats_agg, lookup_join
from braidlog.operators.ordering import with_row_number
from braidlog.schemas import ARRIVAL, POSITION, SHARD
from braidlog.sources.scratch import stage, stage_with_metrics

DEFAULT_FETCH_LIMIT = 100_000
NO_FETCH_LIMIT = 2**62


def consumer_fetch_limit() -> Column:
    """Return the maximum number of stored records a consumer fetches per shard and batch."""
    limit = F.coalesce("max_fetch_records_per_shard", F.lit(DEFAULT_FETCH_LIMIT))
    return F.least(F.greatest(limit, F.lit(1)), F.lit(NO_FETCH_LIMIT))


def stage_positions(positions: DataFrame) -> tuple[DataFrame, Row]:
    """Stage positions or reads for reuse and return them with their table stats."""
    staged, metrics = stage_with_metrics(
        positions, extent=table_stats_agg(positions, SHARD)
    )
    return staged, metrics.extent


def with_sequence_key(records: DataFrame) -> DataFrame:
    """Add ``sequence_key``, the sort key for the sequence number."""
    return records.withColumn("sequence_key", to_sort_key("sequence_number"))


def is_at_or_after_position() -> Column:
    """Check whether a record from :func:`join_positions` is at or after its position."""
    return is_within_bounds("sequence_key", ARRIVAL)


def join_positions(
    records: DataFrame, positions: DataFrame, extent: Row | None = None
) -> DataFrame:
    """Join each record to every position in its shard, without filtering on position bounds."""
    return _join_bounds(
        records, positions.withColumns(position_bounds()).drop(*POSITION), extent
    )


def _join_bounds(
    records: DataFrame, bounds: DataFrame, extent: Row | None
) -> DataFrame:
    keyed = with_sequence_key(records)
    return lookup_join(
        keyed, bounds, SHARD, spread_by=["sequence_key"], prune=True, extent=extent
    )


def admitted(
    records: DataFrame, positions: DataFrame, extent: Row | None = None
) -> DataFrame:
    """Join records to their shard's positions, keeping those at or after each position."""
    active_positions = positions.where(position_bounds()["from_key"].isNotNull())
    return join_positions(records, active_positions, extent).where(
        is_at_or_after_position()
    )


def filter_by_row_position(records: DataFrame) -> DataFrame:
    """Keep records that are at or after the position stored in the same row."""
    return (
        with_sequence_key(records)
        .withColumns(position_bounds())
        .where(is_at_or_after_position())
    )


def fetch_first_records(
    records: DataFrame,
    positions: DataFrame,
    key_cols: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Fetch up to ``cap`` records per position in sequence order, numbered by ``fetch_rank``.

    ``key_cols`` uniquely identifies a position. ``columns`` are selected alongside ``sequence_key``
    and are read only after the upper bounds are planned. The limit counts stored records so that a
    frame is never split: its sub-records share the sequence number after which a reader resumes.
    """
    upper_bounds = plan_reads(records, positions, key_cols).select(
        *key_cols, "last_key"
    )
    fetched = execute_reads(
        records, *stage_positions(positions.join(upper_bounds, list(key_cols)))
    )
    fetched = stage(fetched.select(*key_cols, "sequence_key", *columns))
    return with_row_number(fetched, key_cols, ["sequence_key"], "fetch_rank")


def plan_reads(
    records: DataFrame,
    positions: DataFrame,
    key_cols: Sequence[str],
    extent: Row | None = None,
) -> DataFrame:
    """Compute ``records`` to fetch, ``last_key`` and ``has_more`` for each position with a backlog.

    A count and a maximum are enough for positions within their limit. Sequence numbers are ranked
    only for the remaining positions, and no per-record data is staged.
    """
    backlog, limit = F.col("waiting"), F.col("cap")
    totals = (
        admitted(records, positions, extent)
        .groupBy(*dict.fromkeys([*key_cols, *SHARD, "cap", *position_bounds()]))
        .agg(F.count("*").alias("waiting"), F.max("sequence_key").alias("last_key"))
    )
    exceeds_limit = backlog > limit
    totals, over_limit = stage_with_metrics(
        totals,
        records=F.sum(F.when(exceeds_limit, backlog)),
        extent=table_stats_agg(totals, SHARD, exceeds_limit),
    )
    upper_bounds = totals.where(~exceeds_limit)
    if over_limit.records:
        pending = _join_bounds(
            records, totals.where(exceeds_limit), over_limit.extent
        ).where(is_at_or_after_position())
        ranked = with_row_number(
            pending,
            key_cols,
            ["sequence_key"],
            "rank",
            limit=limit,
            rows=over_limit.records,
        )
        at_limit = ranked.where(F.col("rank") == limit).withColumn(
            "last_key", F.col("sequence_key")
        )
        upper_bounds = upper_bounds.unionByName(at_limit.select(upper_bounds.columns))
    fetch_count = F.least(backlog, limit).alias("records")
    return upper_bounds.select(
        *key_cols, fetch_count, "last_key", exceeds_limit.alias("has_more")
    )


def execute_reads(
    records: DataFrame, reads: DataFrame, extent: Row | None = None
) -> DataFrame:
    """Join each record to every read whose range contains it."""
    candidates = admitted(records, reads.where(F.isnotnull("last_key")), extent)
    return candidates.where(F.col("sequence_key") <= F.col("last_key"))


def sort_by_shard(records: DataFrame) -> DataFrame:
    """Sort globally by shard and sequence number; a large shard spans consecutive partitions."""
    return records.orderBy(_shard_sort_columns())


def sort_within_shards(records: DataFrame) -> DataFrame:
    """Repartition by shard and sort by sequence number. A fetch limit must bound the shard size."""
    return records.repartition(*SHARD).sortWithinPartitions(_shard_sort_columns())


def _shard_sort_columns() -> list[Column | str]:
    """Return sort columns that avoid the computed sort key, which is reevaluated per comparison."""
    return [*SHARD, F.octet_length("sequence_number"), "sequence_number"]

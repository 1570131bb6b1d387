"""Paginate each shard's unread records for consumption by successive batches.

Page numbers are shared across shards: a batch reads the same page numbers from every shard. A
*pages* table has one row per shard and page, with the page's end position and the shard's
cumulative ``records`` count. A *start positions* table has the same schema and one row per shard,
holding its position before the new records and the first page available for them.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from braidlog.functions.numbers import floor_div, to_sort_key
from braidlog.functions.positions import (
    AFTER_SEQUENCE_NUMBER,
    position_bounds,
    end_position,
    is_active,
    build_position,
    row_position,
)
from braidlog.operators import fetch, topology
from braidlog.operators.columns import with_position
from braidlog.operators.lookup import lookup_join
from braidlog.operators.ordering import with_row_number
from braidlog.schemas import POSITION, SHARD, STORED_RECORD

PAGES_SCHEMA = """
    stream_name string, shard_id string, page bigint, records bigint, is_closed boolean,
    iterator_type string, iterator_position string"""

_COLUMNS = [*SHARD, "page", "records", "is_closed", *POSITION]


def get_last_pages(pages: DataFrame) -> DataFrame:
    """Return the row with the highest page number for each shard."""
    last_page = F.max_by(F.struct(*_COLUMNS[len(SHARD) :]), "page")
    return pages.groupBy(SHARD).agg(last_page.alias("last")).select(*SHARD, "last.*")


def get_next_start_positions(
    pages: DataFrame, listing: DataFrame | None, first_page: int
) -> DataFrame:
    """Return the start positions after ``pages`` for a batch beginning at ``first_page``.

    If given, ``listing`` must include each shard's initial position. New shards are added from it,
    and shards that are no longer listed are dropped.
    """
    start_positions = get_last_pages(pages)
    if listing is not None:
        tracked_shards = start_positions.select(
            *SHARD, "page", "records", row_position().alias("reached")
        )
        start_positions = listing.withColumn("is_closed", ~topology.is_open()).join(
            tracked_shards, SHARD, "left"
        )
        start_positions = with_position(
            start_positions, F.coalesce("reached", row_position())
        )
    next_page = F.greatest(F.col("page") + 1, F.lit(first_page))
    return start_positions.withColumn("page", next_page).select(_COLUMNS)


def filter_unread_records(
    records: DataFrame, start_positions: DataFrame, default_page: int | None
) -> DataFrame:
    """Return records from their shard's start position onward, with the first available ``page``.

    Shards without a start position fall back to the record's position columns and ``default_page``.
    """
    bounds = F.struct(*(bound.alias(name) for name, bound in position_bounds().items()))
    shard_bounds = start_positions.select(*SHARD, "page", bounds.alias("edges"))
    page = F.coalesce("page", F.lit(default_page)).alias("page")
    return (
        lookup_join(records, shard_bounds, SHARD, "left", spread_by=["sequence_number"])
        .select(*STORED_RECORD, page, F.coalesce("edges", bounds).alias("edges"))
        .select(*STORED_RECORD, "page", "edges.*")
        .transform(fetch.with_sequence_key)
        .where(fetch.is_at_or_after_position())
        .select(*STORED_RECORD, "page")
    )


def count_new_records(
    unread_records: DataFrame, start_positions: DataFrame, first_page: int
) -> DataFrame:
    """Return start positions, ``new_records`` and ``last_key`` for shards that need new pages.

    A shard with no new records still needs an empty page to mark its end, or to carry its position
    forward if it has no backlog that already does so.
    """
    shard_counts = unread_records.groupBy(SHARD).agg(
        F.min("page").alias("found_page"),
        F.count("*").alias("new_records"),
        F.max(to_sort_key("sequence_number")).alias("last_key"),
    )
    page = F.coalesce("page", "found_page")
    new_count = F.zeroifnull("new_records")
    return (
        shard_counts.join(start_positions, SHARD, "full")
        .where(
            (new_count > 0) | (page == first_page) | (F.col("is_closed") & is_active())
        )
        .withColumns({"page": page, "new_records": new_count})
        .drop("found_page")
    )


def with_page_size(
    shard_counts: DataFrame, max_page_size: int, target_pages: int
) -> DataFrame:
    """Add each shard's ``page_records`` and ``last_page``, aiming for ``target_pages`` pages."""
    last_index = F.greatest(F.col("new_records") - 1, F.lit(0))
    page_size = F.least(floor_div(last_index, target_pages) + 1, F.lit(max_page_size))
    last_page = F.col("page") + floor_div(last_index, page_size)
    return shard_counts.withColumns({"page_records": page_size, "last_page": last_page})


def has_overflow(first_page: int) -> Column:
    """Return whether a shard's new records extend beyond ``first_page``."""
    return (F.col("new_records") > 0) & (F.col("last_page") > first_page)


def build_backlog(
    unread_records: DataFrame,
    overflow_shards: DataFrame,
    extent: Row,
    row_count: int,
    end_page: int,
) -> DataFrame:
    """Assign pages to the records of ``overflow_shards`` and return those left for later batches.

    The last record of each full page before ``end_page`` is also retained, without its payload, as
    a page boundary. ``extent`` describes ``overflow_shards``; ``row_count`` counts their records.
    """
    shard_page_sizes = overflow_shards.select(*SHARD, "page_records")
    page_size = F.col("page_records")
    shard_records = lookup_join(
        unread_records,
        shard_page_sizes,
        SHARD,
        spread_by=["sequence_number"],
        prune=True,
        extent=extent,
    )
    numbered_records = with_row_number(
        fetch.with_sequence_key(shard_records),
        SHARD,
        ["sequence_key"],
        "place",
        rows=row_count,
    )
    page = F.col("page") + floor_div(F.col("place") - 1, page_size)
    fills_page = F.col("place") % page_size == 0
    return (
        numbered_records.where((page >= end_page) | fills_page)
        .withColumn("data", F.when(page >= end_page, F.col("data")))
        .select(*STORED_RECORD, fills_page.alias("fills_page"), page.alias("page"))
    )


def filter_up_to_bounds(records: DataFrame, boundary_records: DataFrame) -> DataFrame:
    """Keep records up to and including their shard's boundary record, or all if it has none."""
    upper_bounds = boundary_records.select(
        *SHARD, to_sort_key("sequence_number").alias("end_key")
    )
    joined = lookup_join(
        records, upper_bounds, SHARD, "left", spread_by=["sequence_number"]
    )
    in_bounds = F.isnull("end_key") | (
        to_sort_key("sequence_number") <= F.col("end_key")
    )
    return joined.where(in_bounds).drop("end_key")


def build_new_pages(shard_counts: DataFrame, backlog: DataFrame | None) -> DataFrame:
    """Build page rows from ``shard_counts`` and the output of :func:`build_backlog`, if any."""
    previous_count = F.zeroifnull("records")
    is_after_sequence = F.col("iterator_type") == AFTER_SEQUENCE_NUMBER
    max_key = F.greatest(
        "last_key", F.when(is_after_sequence, to_sort_key("iterator_position"))
    )
    last_pages = with_position(shard_counts, end_position(F.col("is_closed"), max_key))
    total_count = previous_count + F.col("new_records")
    last_pages = last_pages.withColumns(
        {"page": F.col("last_page"), "records": total_count}
    )
    if backlog is None:
        return last_pages.select(_COLUMNS)
    running_count = (F.col("page") - F.col("first_page") + 1) * F.col("page_records")
    full_pages = (
        backlog.where("fills_page")
        .join(shard_counts.withColumnRenamed("page", "first_page"), SHARD)
        .where(F.col("page") < F.col("last_page"))
        .transform(
            with_position,
            build_position(AFTER_SEQUENCE_NUMBER, F.col("sequence_number")),
        )
        .withColumn("records", previous_count + running_count)
    )
    return last_pages.select(_COLUMNS).union(full_pages.select(_COLUMNS))

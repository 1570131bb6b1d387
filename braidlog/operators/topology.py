"""Shard lineage and hash key coverage, derived from a shard listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog.errors import ListingError
from braidlog.functions.numbers import (
    HASH_KEY_COUNT,
    to_sort_key,
    sort_key_to_digits,
    shift_hash_key,
)
from braidlog.operators import graphs
from braidlog.operators.ordering import max_before, sum_before, with_running_aggregates
from braidlog.schemas import SHARD


def is_open() -> Column:
    """Return whether the listed shard still accepts writes."""
    return F.col("ending_sequence_number").isNull()


def declared_parent_ids() -> Column:
    """Return a shard's distinct parent ids, including those missing from the listing."""
    return F.array_distinct(
        F.array_compact(F.array("parent_shard_id", "adjacent_parent_shard_id"))
    )


def collect_sorted_ids(
    shard_id: Column | str, condition: Column | None = None
) -> Column:
    """Aggregate shard ids into an ascending array, optionally filtered by ``condition``."""
    shard_id = F.col(shard_id) if isinstance(shard_id, str) else shard_id
    return F.sort_array(
        F.collect_list(shard_id if condition is None else F.when(condition, shard_id))
    )


def summarize_shard_status(listing: DataFrame) -> DataFrame:
    """Return the ids and counts of each stream's open and closed shards."""
    shards = listing.groupBy("stream_name").agg(
        collect_sorted_ids("shard_id", is_open()).alias("open_shards"),
        collect_sorted_ids("shard_id", ~is_open()).alias("closed_shards"),
    )
    return shards.withColumns(
        {"open_count": F.size("open_shards"), "closed_count": F.size("closed_shards")}
    )


def get_parent_edges(listing: DataFrame) -> DataFrame:
    """Return ``child``-``parent`` edges between listed shards, with each shard's open status."""
    return _get_declared_edges(listing).where(F.col("parent_open").isNotNull())


def get_child_shards(listing: DataFrame) -> DataFrame:
    """Return each listed parent with the child shards created by splitting or merging it."""
    return (
        get_parent_edges(listing)
        .groupBy("stream_name", F.col("parent").alias("shard_id"))
        .agg(collect_sorted_ids("child").alias("children"))
        .withColumn("child_count", F.size("children"))
    )


def classify_shard_origins(listing: DataFrame) -> DataFrame:
    """Classify each shard as initial, split or merge, with its listed and expired parents."""
    is_parent_listed = F.col("parent_open").isNotNull()
    origin = F.lit(["initial", "split", "merge"])[F.count("parent").cast("int")]
    return (
        _get_declared_edges(listing)
        .groupBy("stream_name", F.col("child").alias("shard_id"))
        .agg(
            origin.alias("origin"),
            collect_sorted_ids("parent", is_parent_listed).alias("parents"),
            collect_sorted_ids("parent", ~is_parent_listed).alias("expired_parents"),
        )
    )


def find_unclosed_parents(listing: DataFrame, strict: bool = False) -> DataFrame:
    """Find open shards that have a listed child; with ``strict``, raise if there are any."""
    open_parent_edges = get_parent_edges(listing).where("parent_open")
    if strict and (
        edge := open_parent_edges.orderBy("stream_name", "parent", "child").first()
    ):
        raise ListingError(
            f"Parent {edge.parent} of {edge.child} in stream {edge.stream_name} is not closed; "
            "the listing has probably raced with resharding"
        )
    return open_parent_edges.select(
        "stream_name",
        F.col("parent").alias("parent_shard_id"),
        F.col("child").alias("child_shard_id"),
    )


def ancestors(listing: DataFrame, shards: DataFrame | None = None) -> DataFrame:
    """Return every ancestor of ``shards`` with its distance.

    ``shards`` must be distinct and defaults to the open shards.
    """
    edges = get_parent_edges(listing)
    if shards is None:
        edges = edges.withColumn("origin", F.when(F.col("child_open"), F.col("child")))
    else:
        start_nodes = shards.select(*SHARD, "shard_id").toDF(
            "stream_name", "child", "origin"
        )
        edges = edges.join(start_nodes, ["stream_name", "child"], "left")
    lineage = graphs.find_ancestors(
        edges.select("stream_name", "child", "parent", "origin"), ["stream_name"]
    )
    return lineage.withColumnsRenamed(
        {"origin": "shard_id", "node": "ancestor_shard_id"}
    )


def compute_generations(listing: DataFrame) -> DataFrame:
    """Compute the ``generation`` of shards with listed parents; all others are implicitly 0."""
    depths = graphs.compute_depths(_get_edge_ids(listing), ["stream_name"])
    return depths.withColumnsRenamed({"node": "shard_id", "depth": "generation"})


def compute_generations_and_components(listing: DataFrame) -> DataFrame:
    """Compute each listed shard's generation and the lowest shard id in its connected component."""
    components = graphs.find_connected_components(
        _get_edge_ids(listing), ["stream_name"]
    )
    return (
        listing.join(compute_generations(listing), SHARD, "left")
        .join(components.withColumnRenamed("node", "shard_id"), SHARD, "left")
        .select(
            *SHARD,
            F.zeroifnull("generation").alias("generation"),
            F.coalesce("root", "shard_id").alias("family_shard_id"),
        )
    )


def compute_hash_coverage(listing: DataFrame) -> DataFrame:
    """Split each stream's key space into ranges covered by a constant number of open shards."""
    min_key = F.lit("0")
    end_key = F.lit(str(HASH_KEY_COUNT))
    weight = is_open().cast("int")
    deltas = [
        (F.col("starting_hash_key"), weight),
        (shift_hash_key("ending_hash_key", 1), -weight),
        (min_key, F.lit(0)),
        (end_key, F.lit(0)),
    ]
    deltas = [
        F.struct(to_sort_key(key).alias("point"), delta.alias("step"))
        for key, delta in deltas
    ]
    boundaries = (
        listing.select("stream_name", F.inline(F.array(deltas)))
        .groupBy("stream_name", "point")
        .agg(F.sum("step").alias("step"))
        .where(
            (F.col("step") != 0)
            | F.col("point").isin(to_sort_key(min_key), to_sort_key(end_key))
        )
    )
    # Each boundary closes the range that started at the previous boundary.
    ranges = with_running_aggregates(
        boundaries,
        ["stream_name"],
        ["point"],
        began=max_before(F.col("point")),
        held_by=sum_before(F.col("step")),
    )
    return ranges.where(F.col("began").isNotNull()).select(
        "stream_name",
        sort_key_to_digits("began").alias("from_hash_key"),
        shift_hash_key(sort_key_to_digits("point"), -1).alias("to_hash_key"),
        F.col("held_by").cast("int").alias("open_shards"),
    )


def _get_declared_edges(listing: DataFrame) -> DataFrame:
    """Like :func:`get_parent_edges`, but keep rows with nulls for unlisted or absent parents."""
    edges = listing.select(
        "stream_name",
        F.col("shard_id").alias("child"),
        is_open().alias("child_open"),
        F.explode_outer(declared_parent_ids()).alias("parent"),
    )
    parents = listing.select(
        "stream_name", F.col("shard_id").alias("parent"), is_open().alias("parent_open")
    )
    return edges.join(parents, ["stream_name", "parent"], "left")


def _get_edge_ids(listing: DataFrame) -> DataFrame:
    return get_parent_edges(listing).select("stream_name", "child", "parent")

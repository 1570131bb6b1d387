"""Reports on shard lineage and hash key coverage, based on the shard listing."""

from pyspark.sql import DataFrame, SparkSession

from braidlog.operators import topology
from braidlog.plans.fleet import Fleet


def shards_open_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stream's open (writable) and closed (read-only) shards."""
    return topology.summarize_shard_status(Fleet(spark, data_dir).listing)


def shard_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the child shards that a consumer reads after each listed parent."""
    return topology.get_child_shards(Fleet(spark, data_dir).listing)


def shard_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each shard as created, split or merged, and report its expired parents."""
    return topology.classify_shard_origins(Fleet(spark, data_dir).listing)


def shard_unclosed_parents(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find open shards that have a child, which indicates that the listing raced with resharding.

    If ``strict`` is set, raise a ``ListingError`` naming the first such parent.
    """
    return topology.find_unclosed_parents(Fleet(spark, data_dir).listing, strict)


def shard_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed ancestor of each open shard, with its distance from that shard."""
    return topology.ancestors(Fleet(spark, data_dir).listing)


def shard_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's generation and connected component, for parent-first reprocessing."""
    return topology.compute_generations_and_components(Fleet(spark, data_dir).listing)


def hash_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stream's key space into ranges by open shard count: 0 is a gap, 2 an overlap."""
    return topology.compute_hash_coverage(Fleet(spark, data_dir).listing)

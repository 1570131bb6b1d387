"""Session configuration accessors, mainly size thresholds that select an execution strategy."""

import re

from pyspark.sql import SparkSession

MAX_UNSLICED_ROWS = "spark.braidlog.unslicedRows"
MAX_SINGLE_TASK_EDGES = "spark.braidlog.taskGraphLinks"
MAX_REWRITE_BYTES = "spark.braidlog.rewriteBytes"
MAX_HASH_TABLE_BYTES = "spark.braidlog.hashTableBytes"


def max_unsliced_rows(spark: SparkSession) -> int:
    """Return the maximum row count for sorting a group in a single task."""
    return int(spark.conf.get(MAX_UNSLICED_ROWS, "200000"))


def max_single_task_edges(spark: SparkSession) -> int:
    """Return the maximum edge count for traversing a lineage graph in a single task."""
    return int(spark.conf.get(MAX_SINGLE_TASK_EDGES, "2000"))


def max_rewrite_bytes(spark: SparkSession) -> int:
    """Return the size up to which a keyed table is rewritten on every merge."""
    return _parse_byte_size(spark.conf.get(MAX_REWRITE_BYTES, "256m"))


def max_hash_table_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a join's in-memory build side."""
    return _parse_byte_size(spark.conf.get(MAX_HASH_TABLE_BYTES, "48m"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a broadcast table, or 0 if auto-broadcast is disabled."""
    broadcast_enabled = (
        _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")) > 0
    )
    return max_hash_table_bytes(spark) if broadcast_enabled else 0


def min_split_bytes(spark: SparkSession) -> int:
    """Return the size below which Spark does not split a file across tasks."""
    return _parse_byte_size(spark.conf.get("spark.sql.files.openCostInBytes"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def retained_batches(spark: SparkSession) -> int:
    """Return the number of committed batches a streaming query retains in its checkpoint."""
    return int(spark.conf.get("spark.sql.streaming.minBatchesToRetain"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def _parse_byte_size(size: str) -> int:
    match = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower())
    if not match:
        raise ValueError(f"{size!r} is not a size such as 64m")
    number, unit = match.groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)

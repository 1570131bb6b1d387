"""Maintenance jobs that sort, trim or reshard a log.

Whenever the input or a parameter has changed, a job writes to the next numbered folder in its
``work_dir``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog import schemas
from braidlog.functions import frames
from braidlog.operators import fetch, history, resharding
from braidlog.operators.unpacking import unpack
from braidlog.plans.fleet import LISTED_AT, Fleet
from braidlog.sources.log import RECORDS_PARTITION, Log

_COPIED_RECORDS_SCHEMA = f"""{schemas.RECORDS},
    source_shard_id string, source_sequence_number string, source_sub_sequence int"""


def shard_ordered_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the log to ``export`` in shard and sequence order, and return each record's ordinal.

    File names follow the sort order, and a large shard spans multiple files. ``arrived_early``
    flags records that arrived before a record with a lower sequence number.
    """
    fleet = Fleet(spark, data_dir)
    export_folder = fleet.edition(work_dir, "stream_records") / "export"
    return history.with_shard_ordinal(
        export_folder.write_once(lambda: fetch.sort_by_shard(fleet.records))
    )


def key_order_across_reshards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user record within its partition key, across shard splits and merges."""
    fleet = Fleet(spark, data_dir)
    return history.rank_within_partition_key(fleet.records, fleet.listing)


def log_retention_trim(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = LISTED_AT,
) -> DataFrame:
    """Write the log to ``trimmed`` without each shard's expired prefix; return a trim report."""
    fleet = Fleet(spark, data_dir)
    output_folder = fleet.edition(
        work_dir, "stream_records", "stream_catalog", now=now.timestamp()
    )
    records = fleet.records
    horizons = (output_folder / "horizons").write_once(
        lambda: history.compute_trim_horizons(records, fleet.catalog, now)
    )
    trimmed = (output_folder / "trimmed").write_once(
        lambda: history.trim_records(records, horizons)
    )
    return history.build_trim_report(horizons, trimmed)


def reshard_copy_uniform(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, shard_bits: int = 3
) -> DataFrame:
    """Copy every stream into a new ``log`` with 2^``shard_bits`` uniform shards, and read it back.

    A record's new sequence number is its ordinal within the target shard.
    """
    fleet = Fleet(spark, data_dir)
    records = fleet.records
    log = Log(
        spark, fleet.edition(work_dir, "stream_records", shard_bits=shard_bits) / "log"
    )
    if not log.has_listing():
        streams = records.select("stream_name").distinct()
        log.publish_listing(resharding.build_uniform_listing(streams, 2**shard_bits))
    if not log.has_records():
        resharded_records = resharding.assign_uniform_shards(
            unpack(records), shard_bits
        )
        storage_columns = {
            "sequence_number": F.col("ordinal").cast("string"),
            "data": frames.escape_payload(F.col("partition_key"), F.col("data")),
        }
        log.load(resharded_records.withColumns(storage_columns).drop("ordinal"))
    return unpack(log.table(RECORDS_PARTITION, _COPIED_RECORDS_SCHEMA)).select(
        "stream_name",
        "source_shard_id",
        "source_sequence_number",
        F.col("source_sub_sequence").alias("sub_sequence"),
        "shard_id",
        F.col("sequence_number").cast("long").alias("ordinal"),
        "partition_key",
        "data",
    )

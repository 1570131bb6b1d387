"""Streaming jobs that maintain running aggregates over the records of a log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog.functions.clock import utc_day
from braidlog.functions.payloads import parse_integer, decode_utf8
from braidlog.operators import sketches
from braidlog.plans.fleet import Fleet
from braidlog.schemas import ARRIVAL
from braidlog.sources.scratch import resolve_work_folder
from braidlog.sources.tables import BatchTable
from braidlog.streaming.running import run_foreach_batch, overwrite_rows, upsert_rows

# Enough counters to limit a key's undercount to 1% of the records in its stream.
_HEAVY_HITTER_COUNTERS = 100


def stream_word_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the occurrences of each payload per text stream, treating invalid UTF-8 as null.

    The ``counts`` table is overwritten with the complete result after every batch.
    """
    payloads = Fleet(spark, data_dir).payload_stream("text")
    counts = payloads.groupBy(
        "stream_name", decode_utf8(F.col("data")).alias("word")
    ).agg(F.count("*").alias("occurrences"))
    return overwrite_rows(counts, resolve_work_folder(spark, work_dir), "counts")


def stream_integer_payloads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert running aggregates for each integer stream into ``totals``.

    Malformed payloads are counted as rejected and do not fail the query.
    """
    payloads = Fleet(spark, data_dir).payload_stream("integer")
    totals = (
        payloads.withColumn("number", parse_integer(F.col("data")))
        .groupBy("stream_name")
        .agg(
            F.count("number").alias("numbers"),
            F.count_if(F.isnull("number")).alias("rejected"),
            F.sum("number").alias("total"),
            F.min("number").alias("smallest"),
            F.max("number").alias("largest"),
        )
    )
    return upsert_rows(
        totals, resolve_work_folder(spark, work_dir), "totals", ["stream_name"]
    )


def stream_team_usage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert stored record counts and sizes per team and day into ``usage``.

    Streams without a team are grouped under null.
    """
    fleet = Fleet(spark, data_dir)
    record_size = F.length("data")
    usage = (
        fleet.stream_with_catalog(fleet.catalog.select("stream_name", "team"), "left")
        .groupBy("team", utc_day(ARRIVAL).alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.sum(record_size).alias("data_bytes"),
            F.max(record_size).alias("largest_record_bytes"),
        )
    )
    return upsert_rows(
        usage, resolve_work_folder(spark, work_dir), "usage", ["team", "day"]
    )


def stream_approx_heavy_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, percent: int = 5
) -> DataFrame:
    """Find the partition keys that account for at least ``percent`` of their stream's records.

    Uses a bounded-size heavy hitters sketch stored in ``summary``. There are no false negatives,
    and false positives are at most one percentage point below the threshold.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    sketch_table = BatchTable(work_folder / "summary", sketches.HEAVY_HITTERS_SCHEMA)

    def update_sketch(batch_df: DataFrame, batch_no: int) -> None:
        merged = sketches.update_heavy_hitters(
            sketch_table.read(), batch_df, _HEAVY_HITTER_COUNTERS
        )
        sketch_table.replace(merged, batch_no)

    records = Fleet(spark, data_dir).record_stream(deaggregate=False)
    run_foreach_batch(
        records.select("stream_name", "partition_key"), update_sketch, work_folder
    )
    return sketches.get_heavy_hitters(sketch_table.read(), percent - 1)

"""Jobs that process sink input rows. Jobs that persist rows write them to a new ``log``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog.operators import resharding, routing
from braidlog.plans.fleet import FULL_LOG_OPTIONS, Fleet
from braidlog.schemas import SHARD
from braidlog.sources.folder import Folder
from braidlog.sources.log import Log
from braidlog.sources.scratch import resolve_work_folder
from braidlog.streaming.running import catch_up
from braidlog.streaming.sink import Sink, write_calls
from braidlog.streaming.source import Source, rename_to_table_columns

_WRITTEN_COLUMNS = [*SHARD, "partition_key", "data"]


def route_to_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash key and target open shard for each sink row with a partition key."""
    fleet = Fleet(spark, data_dir)
    keyed_df = fleet.sink_rows.dropna(subset="partition_key")
    routed_df = routing.ShardRouter(fleet.listing).route(keyed_df, ["row_id"])
    return routed_df.select("row_id", "stream_name", "hash_key", "shard_id")


def sink_rejected_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the rows a stream would reject and why. Full rows are saved to ``quarantine``."""
    fleet = Fleet(spark, data_dir)

    def get_rejected_rows() -> DataFrame:
        validated_df = routing.ShardRouter(fleet.listing).check(
            fleet.sink_rows, ["row_id"]
        )
        return validated_df.where(~routing.is_accepted())

    work_folder = fleet.edition(work_dir, "sink_rows", "shard_listing")
    quarantine_df = (work_folder / "quarantine").write_once(get_rejected_rows)
    return quarantine_df.select(
        "row_id", "writer_id", "call_no", "stream_name", "reason"
    )


def sink_write_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream all rows through the sink, one record per row, and return the stored records.

    Rejected rows are stored in the log with their rejection reason.
    """
    log = _stream_into_log(
        Fleet(spark, data_dir), resolve_work_folder(spark, work_dir), packed=False
    )
    return log.records().select(*_WRITTEN_COLUMNS, "sequence_number")


def sink_write_aggregated(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream all rows through the sink with record aggregation, then read them via the source."""
    log = _stream_into_log(
        Fleet(spark, data_dir), resolve_work_folder(spark, work_dir), packed=True
    )
    records_df = rename_to_table_columns(
        Source(spark, FULL_LOG_OPTIONS, path=log.folder).read()
    )
    return records_df.select(*_WRITTEN_COLUMNS, "sequence_number", "sub_sequence")


def sink_replay_idempotent(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each writer's batches exactly once, even if replayed, and return the stored records."""
    fleet = Fleet(spark, data_dir)
    log = _create_log_with_fleet_shards(fleet, resolve_work_folder(spark, work_dir))
    write_calls(log, fleet.sink_rows, strict=False)
    return log.records().select(_WRITTEN_COLUMNS)


def sink_fail_on_error(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write only the calls with no rejected rows, and return the outcome of every call."""
    fleet = Fleet(spark, data_dir)
    log = _create_log_with_fleet_shards(fleet, resolve_work_folder(spark, work_dir))
    return write_calls(log, fleet.sink_rows, strict=True)


def _create_log_with_fleet_shards(fleet: Fleet, work_folder: Folder) -> Log:
    """Return the job's log, publishing the fleet's shard listing if it is missing or stale."""
    log = Log(fleet.spark, work_folder / "log")
    listing_df = resharding.reset_sequence_numbers(fleet.listing)
    if not log.has_listing() or _rows_differ(log.listing(), listing_df):
        log.publish_listing(listing_df)
    return log


def _rows_differ(left_df: DataFrame, right_df: DataFrame) -> bool:
    return not left_df.subtract(right_df).union(right_df.subtract(left_df)).isEmpty()


def _stream_into_log(fleet: Fleet, work_folder: Folder, packed: bool) -> Log:
    log = _create_log_with_fleet_shards(fleet, work_folder)
    sink = Sink(
        fleet.spark,
        path=log.folder,
        streamNameColumn="stream_name",
        aggregationEnabled=packed,
        failOnRefusedRows=False,
    )
    partition_key = F.col("partition_key").alias("partitionKey")
    catch_up(
        sink.writer(
            fleet.stream("sink_rows").select("stream_name", partition_key, "data")
        ),
        work_folder,
    )
    return log

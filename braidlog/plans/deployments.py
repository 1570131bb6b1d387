"""Streaming jobs that start or resume many consumers at once.

A single query serves all consumers: each stored record is read once and joined with the positions
of its shard's consumers. Their user records are appended to the ``delivered`` table. Consumers and
shards added between runs are picked up and backfilled from previously processed files.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog import schemas
from braidlog.operators import fetch, findings, starts
from braidlog.operators.unpacking import unpack
from braidlog.plans.fleet import Fleet
from braidlog.schemas import CONSUMER_SHARD, POSITION, SHARD, USER_RECORD
from braidlog.sources import checkpoint_files
from braidlog.sources.folder import Folder
from braidlog.sources.scratch import stage, resolve_work_folder
from braidlog.sources.tables import BatchTable
from braidlog.streaming.running import run_foreach_batch


def stream_start_latest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Start consumers whose starting position is "latest" or unset from their creation time."""
    fleet = Fleet(spark, data_dir)
    work_folder = resolve_work_folder(spark, work_dir)
    return _start(
        fleet, work_folder, starts.with_parsed_start(fleet.read("consumers")), "latest"
    )


def stream_start_from_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Start consumers configured with a position map; shards not in the map start at "latest".

    Invalid starting positions are reported in ``findings``.
    """
    fleet = Fleet(spark, data_dir)
    work_folder = resolve_work_folder(spark, work_dir)
    consumers = stage(starts.with_parsed_start(fleet.read("consumers")))
    findings.report_findings(work_folder, starts.report_invalid_starts(consumers))
    return _start(fleet, work_folder, consumers, "map")


def stream_resume_consumers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    checkpoints_dir: str | None = None,
) -> DataFrame:
    """Resume stopped consumers, delivering all unread records from checkpointed and new shards.

    ``findings`` lists the consumers that cannot resume, and lost-shard warnings for the others.

    Queries that wrote a commit file per batch and shard can be resumed in place: set
    ``checkpoints_dir`` to a directory with one checkpoint folder per consumer id, which is read
    instead of the fleet's logs. The folders are not modified, so a downgrade remains possible.
    """
    fleet = Fleet(spark, data_dir)
    work_folder = resolve_work_folder(spark, work_dir)
    consumers = fleet.consumers()
    if checkpoints_dir:
        offset_log, commits = checkpoint_files.read_logs(Folder(spark, checkpoints_dir))
        consumers = replace(consumers, offset_log=offset_log, commits=commits)
    findings.report_findings(work_folder, *consumers.faults())
    positions = consumers.next_positions(consumers.runnable)
    positions = positions.select("consumer_id", *SHARD, *POSITION)
    return _deliver(fleet, work_folder, positions, CONSUMER_SHARD, fetch.admitted)


def _start(
    fleet: Fleet, work_folder: Folder, consumers: DataFrame, start_kind: str
) -> DataFrame:
    def match_records(records: DataFrame, readers: DataFrame) -> DataFrame:
        records_with_positions = starts.with_initial_position(
            records, readers, spread_by="sequence_number"
        )
        return fetch.filter_by_row_position(records_with_positions)

    selected_consumers = consumers.where(F.col("start_kind") == start_kind)
    return _deliver(
        fleet, work_folder, selected_consumers, ["consumer_id"], match_records
    )


def _deliver(
    fleet: Fleet,
    work_folder: Folder,
    readers: DataFrame,
    key: list[str],
    match_records: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Deliver the records selected by ``match_records`` to ``readers``.

    Readers are registered once per ``key`` and never updated. Record files and reader files are
    both streamed. Each micro-batch joins its new records with all readers so far, and its new
    readers with the records of previous batches.
    """
    readers_table = BatchTable(work_folder / "readers", readers.schema)
    unregistered_readers = readers.join(readers_table.read(), key, "anti").select(
        readers.columns
    )
    if not readers_table.live_batches() or not unregistered_readers.isEmpty():
        readers_table.append(unregistered_readers)
    delivered_table = BatchTable(
        work_folder / "delivered", f"consumer_id bigint, {schemas.USER_RECORDS}"
    )
    file_log = BatchTable(
        work_folder / "seen", "path string, side string, batch_no bigint"
    )
    sources = {
        "records": (fleet.folder("stream_records"), schemas.RECORDS),
        "readers": (readers_table.folder, readers_table.schema),
    }

    def process_batch(files: DataFrame, batch_no: int) -> None:
        file_log.append(
            files.withColumn("batch_no", F.lit(batch_no).cast("long")), batch_no
        )
        files = file_log.read().collect()

        def read_source(side: str, batches: range) -> DataFrame:
            folder, schema = sources[side]
            paths = [f.path for f in files if f.side == side and f.batch_no in batches]
            return folder.read_files(schema, paths)

        previous_batches = range(batch_no)
        current_batch = range(batch_no, batch_no + 1)
        matched = match_records(
            read_source("records", current_batch),
            read_source("readers", range(batch_no + 1)),
        )
        if (
            batch_no
            and (new_readers := read_source("readers", current_batch)).inputFiles()
        ):
            matched = matched.unionByName(
                match_records(read_source("records", previous_batches), new_readers)
            )
        delivered_table.append(
            unpack(matched).select("consumer_id", *USER_RECORD), batch_no
        )

    streams = (
        sources[side][0].file_stream().withColumn("side", F.lit(side))
        for side in sources
    )
    run_foreach_batch(DataFrame.union(*streams), process_batch, work_folder)
    return delivered_table.read()

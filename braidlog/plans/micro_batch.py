"""A micro-batch across multiple consumers, persisted after each step so that it can be resumed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog.errors import OptionError
from braidlog.functions.positions import end_position
from braidlog.operators import commit_log, fetch, findings, offsets, reconcile
from braidlog.operators.columns import with_position
from braidlog.operators.consumers import ConsumerTables
from braidlog.operators.unpacking import unpack
from braidlog.schemas import (
    CONSUMER_BATCH,
    CONSUMER_SHARD,
    POSITION,
    SHARD,
    USER_RECORD,
)
from braidlog.sources.folder import Folder


class MicroBatch:
    """Writes the ``plan``, ``offsets``, ``records`` and ``commits`` tables to one folder.

    The tables are written in that order, each atomically. Reruns are idempotent: they use the
    stored plan to write any missing tables and leave existing ones unchanged.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def run(self, consumers: ConsumerTables, records: DataFrame) -> DataFrame:
        """Fetch and commit the batch, and return the end position per consumer and shard.

        Consumers that cannot run are reported in ``findings``.
        """

        def build_plan() -> DataFrame:
            findings.report_findings(self.folder, *consumers.faults())
            return _plan(consumers, records)

        plan = (self.folder / "plan").write_once(build_plan)
        is_drained = ~F.col("is_open") & ~F.col("has_more")
        end_positions = with_position(plan, end_position(is_drained, F.col("last_key")))

        def fetch_records() -> DataFrame:
            reads = plan.select(*CONSUMER_BATCH, *SHARD, *POSITION, "last_key")
            return unpack(fetch.execute_reads(records, reads)).select(
                *CONSUMER_BATCH, *USER_RECORD
            )

        def build_commits() -> DataFrame:
            return commit_log.with_next_attempt(consumers.commits, end_positions)

        (self.folder / "offsets").write_once(lambda: offsets.serialize_offsets(plan))
        (self.folder / "records").write_once(fetch_records)
        (self.folder / "commits").write_once(build_commits)
        return end_positions.select(*CONSUMER_SHARD, "batch_no", "records", *POSITION)

    def offset_texts(self) -> DataFrame:
        """Return the serialized start offsets of each consumer's batch."""
        return (self.folder / "offsets").read()


def get_consumers_after_steps(
    consumers: ConsumerTables, work_folder: Folder, steps: int
) -> ConsumerTables:
    """Load the consumer state after the first ``steps`` batches from their numbered folders."""
    if steps == 0:
        return consumers
    commits_folder = work_folder / (steps - 1) / "commits"
    if not commits_folder.exists():
        raise OptionError(f"Step {steps - 1} in {work_folder} has to finish first")
    new_offsets = work_folder.spark.read.parquet(
        *(str(work_folder / step / "offsets") for step in range(steps))
    )
    timestamp_columns = dict.fromkeys(
        ("planned_at", "finished_at"), F.current_timestamp()
    )
    offset_log = consumers.offset_log.unionByName(
        new_offsets.withColumns(timestamp_columns)
    )
    return replace(consumers, offset_log=offset_log, commits=commits_folder.read())


def _plan(consumers: ConsumerTables, records: DataFrame) -> DataFrame:
    """Plan a read per consumer and shard: batch number, start, and end within the fetch limit."""
    runnable = consumers.runnable
    batches = runnable.select(
        "consumer_id",
        F.col("next_batch_no").alias("batch_no"),
        fetch.consumer_fetch_limit().alias("cap"),
    )
    start_positions = consumers.next_positions(runnable).join(batches, "consumer_id")
    start_positions, extent = fetch.stage_positions(start_positions)
    read_bounds = fetch.plan_reads(records, start_positions, CONSUMER_SHARD, extent)
    unlisted_entries = reconcile.get_unlisted_stream_entries(
        consumers.checkpoint, consumers.listing
    )
    unlisted_entries = unlisted_entries.select("consumer_id", *SHARD, *POSITION).join(
        batches, "consumer_id"
    )
    return (
        start_positions.join(read_bounds, CONSUMER_SHARD, "left")
        .unionByName(unlisted_entries, allowMissingColumns=True)
        .fillna({"records": 0, "has_more": False})
    )

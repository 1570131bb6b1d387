"""Jobs for the offset log and commit log, which track consumer progress."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog import schemas
from braidlog.operators import checkpoint_folders, commit_log, findings, offsets
from braidlog.operators.commit_log import ENTRY_KEY
from braidlog.plans.fleet import Fleet
from braidlog.plans.micro_batch import MicroBatch, get_consumers_after_steps
from braidlog.schemas import CONSUMER_SHARD, POSITION
from braidlog.sources.scratch import stage, resolve_work_folder
from braidlog.sources.tables import BatchTable, KeyedTable
from braidlog.streaming.running import run_foreach_batch


def checkpoint_positions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the end positions of each consumer's last completed batch.

    A consumer whose batch committed no positions is reported as an error in ``findings``.
    """
    fleet = Fleet(spark, data_dir)
    entries = stage(commit_log.get_checkpoints(fleet.offset_log, fleet.commits))
    findings.report_findings(
        resolve_work_folder(spark, work_dir), commit_log.missing_commits(entries)
    )
    return entries.where(~commit_log.is_missing_commits()).select(
        *CONSUMER_SHARD, "batch_no", *POSITION
    )


def offset_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged offset JSON into a row per batch and shard, or one flagged row if malformed."""
    parsed = offsets.parse_start_positions(Fleet(spark, data_dir).offset_texts)
    return parsed.select(
        *ENTRY_KEY, "is_valid", "stream_name", "offset_batch_no", *POSITION
    )


def offset_json_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each checkpoint to JSON for use as a redeployed consumer's starting position."""
    return offsets.serialize_offsets(Fleet(spark, data_dir).consumers().entries).drop(
        "batch_no"
    )


def batch_read_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reads in each consumer's last planned batch, in shard order."""
    return commit_log.get_planned_reads(Fleet(spark, data_dir).offset_log)


def restart_recovery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each consumer would start fresh, replay a batch, resume or fail on restart."""
    fleet = Fleet(spark, data_dir)
    return commit_log.build_recovery_plans(
        fleet.read("consumers"), fleet.offset_log, fleet.commits
    )


def commit_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each consumer's full history for signs of skipped or reprocessed records."""
    fleet = Fleet(spark, data_dir)
    return commit_log.audit_commit_log(fleet.offset_texts, fleet.commits)


def commit_log_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert streamed commits from all task attempts into ``entries``, keeping the highest attempt.

    A commit without a position fails its batch.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    commits = Fleet(spark, data_dir).stream_in_batches("shard_commits", batches)
    table = KeyedTable(
        work_folder / "entries", commits.schema, ENTRY_KEY, newest_by=["attempt"]
    )
    run_foreach_batch(commit_log.require_positions(commits), table.merge, work_folder)
    return table.read()


def commit_log_purge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    retained_batches: int = 100,
) -> DataFrame:
    """Retain only each consumer's last ``retained_batches`` batches in the ``entries`` table.

    The table is a purged copy; the commit log itself is never modified. A later purge writes a
    new version only if the logs or the retention have changed. Superseded folders are logged but
    left in place, because the library never deletes output from a previous run.
    """
    fleet = Fleet(spark, data_dir)
    retained_entries = commit_log.purge_old_commits(
        commit_log.entries(fleet.commits), fleet.offset_log, retained_batches
    )
    work_folder = fleet.edition(
        work_dir, "shard_commits", "offset_log", retained=retained_batches
    )
    return (
        (work_folder / "entries")
        .write_once(lambda: retained_entries)
        .select(*ENTRY_KEY, *POSITION)
    )


def checkpoint_rollback(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll back corrupt checkpoint folders to their latest valid batch, and report on all folders.

    The repaired folders are stored in the ``files`` table, which later runs use as input until the
    fleet's folders change. A rollback drops the files of all later batches and leaves every
    other file unchanged.
    """
    fleet = Fleet(spark, data_dir)
    work_folder = fleet.edition(work_dir, "checkpoint_files")
    table = BatchTable(work_folder / "files", schemas.CHECKPOINT_FILES)
    is_first_run = not table.live_batches()
    files = fleet.read("checkpoint_files") if is_first_run else table.read()
    flagged_files = checkpoint_folders.with_removal_flag(
        files, stage(checkpoint_folders.plan_repairs(files))
    )
    if is_first_run or not flagged_files.where("is_removed").isEmpty():
        table.replace(flagged_files.where(~F.col("is_removed")).select(files.columns))
    return checkpoint_folders.build_repair_report(flagged_files)


def checkpoint_upgrade_in_place(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, step: int = 0
) -> DataFrame:
    """Resume from a previous build's checkpoint folders, running one micro-batch per step.

    Batch numbers continue from each folder's last batch, and existing files are never modified.
    Each step writes its files to the ``files`` table in its own folder, using the previous build's
    format to allow a downgrade. Consumers with a corrupt folder are reported in ``findings`` and
    skipped. Returns the new batch's end position in each shard.
    """
    fleet = Fleet(spark, data_dir)
    work_folder = resolve_work_folder(spark, work_dir)
    files = fleet.read("checkpoint_files")
    offset_log, commits = checkpoint_folders.restore_logs(files)
    consumer_options = fleet.read("consumers").join(
        files.select("consumer_id").distinct(), "consumer_id"
    )
    consumers = replace(
        fleet.consumers(),
        options=consumer_options,
        offset_log=offset_log,
        commits=commits,
    )

    batch = MicroBatch(work_folder / step)
    end_positions = batch.run(
        get_consumers_after_steps(consumers, work_folder, step), fleet.records
    )
    (batch.folder / "files").write_once(
        lambda: checkpoint_folders.build_batch_files(
            batch.offset_texts(), end_positions
        )
    )
    return end_positions

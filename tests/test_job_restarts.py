"""Tests for restarting jobs in the same work directory after new input or a crash."""

import os
import shutil
import time
from pathlib import Path
from random import Random

import pytest

from braidlog.plans.jobs import JOBS
from braidlog.schemas import SHARD
from tests.support.tables import (
    add_rows,
    assert_rows_equal,
    timestamp_at,
    to_multiset,
    run_sql,
    run_named_statement,
)

SHARD_RECORD_COLUMNS = [*SHARD, "partition_key", "data"]
STREAMING_JOBS_BY_TABLE = {
    "stream_records": [
        "stream_ingest_oldest",
        "stream_json_decode",
        "stream_hourly_archive",
        "stream_word_count",
        "stream_integer_payloads",
        "stream_team_usage",
        "stream_start_latest",
        "stream_resume_consumers",
        "stream_fan_out_by_kind",
        "sink_update_mode_counts",
        "stream_backfill_handover",
        "shard_ordered_export",
        "log_retention_trim",
        "reshard_copy_uniform",
    ],
    "landed_records": [
        "replay_dedup",
        "stream_dedup_resends",
        "stream_sliding_readings",
        "stream_key_sessions",
        "stream_late_event_windows",
        "stream_command_ack_join",
        "stream_counter_gaps",
        "stream_upsert_latest",
    ],
    "shard_commits": ["commit_log_upsert", "commit_log_purge", "checkpoint_positions"],
    "offset_log": ["commit_log_purge"],
    "shard_listing": ["data_loss_policy", "reconcile_shards"],
    "sink_rows": ["sink_rejected_rows"],
    "consumers": ["stream_start_from_json", "start_positions_resolve"],
    "checkpoint_files": ["checkpoint_rollback"],
    "events": ["table_publish_to_stream"],
}


def delete_last_commits(work_dir: Path) -> None:
    """Delete each query's last commit to simulate a crash just after writing that batch."""
    for commits_dir in work_dir.rglob("checkpoint/commits"):
        last_batch_no = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for file_name in str(last_batch_no), f".{last_batch_no}.crc":
            (commits_dir / file_name).unlink(missing_ok=True)


def copy_dataset_without_tables(source_dir, target_dir, *tables):
    """Copy the dataset without ``tables`` and return the rows of each excluded table in random order."""
    shutil.copytree(
        source_dir,
        target_dir,
        ignore=shutil.ignore_patterns(*(f"{t}.parquet" for t in tables)),
    )
    rows_per_table = [
        run_sql(source_dir, f"FROM {table}").to_pylist() for table in tables
    ]
    return [
        [tuple(row.values()) for row in Random(1).sample(rows, len(rows))]
        for rows in rows_per_table
    ]


def write_backdated_file(data_dir, table, rows):
    """Add a file with a 30-day-old modification time, simulating an old file moved into place."""
    existing_files = set(data_dir.rglob("part-*"))
    add_rows(data_dir, **{table: rows})
    (new_file,) = set(data_dir.rglob("part-*")) - existing_files
    os.utime(new_file, (time.time() - 30 * 86_400,) * 2)


def run_with_restart(spark, source_dir, base_dir, table, job_name):
    """Run a job on half of a table, simulate a crash, add the other half and return the rerun's result."""
    data_dir = base_dir / "data"
    work_dir = base_dir / "work"
    (rows,) = copy_dataset_without_tables(source_dir, data_dir, table)
    add_rows(data_dir, **{table: rows[::2]})
    JOBS[job_name](spark, str(data_dir), str(work_dir))
    delete_last_commits(work_dir)
    write_backdated_file(data_dir, table, rows[1::2])
    return JOBS[job_name](spark, str(data_dir), str(work_dir))


@pytest.mark.parametrize(
    ("table", "name"),
    [
        (table, name)
        for table, names in STREAMING_JOBS_BY_TABLE.items()
        for name in names
    ],
)
def test_restart_after_crash_with_new_input_matches_sql(
    spark, odd_dir, tmp_path, table, name
):
    assert_rows_equal(
        run_with_restart(spark, odd_dir, tmp_path, table, name),
        run_named_statement(odd_dir, name),
    )


@pytest.mark.parametrize(
    ("table", "name", "fixed"),
    [
        ("sink_rows", "sink_write_aggregated", SHARD_RECORD_COLUMNS),
        ("stream_records", "stream_relay_random_keys", ["data"]),
    ],
)
def test_resumed_writer_writes_every_row_exactly_once(
    spark, odd_dir, tmp_path, table, name, fixed
):
    written_df = run_with_restart(spark, odd_dir, tmp_path, table, name)
    assert to_multiset(written_df, *fixed) == to_multiset(
        JOBS[name](spark, odd_dir), *fixed
    )


@pytest.mark.parametrize("name", ["stream_capped_drain", "stream_time_budget_fetch"])
def test_resumed_drain_reads_every_record_exactly_once(spark, odd_dir, tmp_path, name):
    batches_df = run_with_restart(spark, odd_dir, tmp_path, "stream_records", name)
    record_counts_sql = (
        "SELECT stream_name, shard_id, count(*) FROM stream_records GROUP BY ALL"
    )
    assert to_multiset(batches_df.groupBy(SHARD).sum("records")) == to_multiset(
        run_sql(odd_dir, record_counts_sql)
    )


def test_newly_discovered_shards_are_read_from_the_beginning(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "data"
    work_dir = str(tmp_path / "work")
    job_name = "stream_resume_consumers"
    listing, records = copy_dataset_without_tables(
        odd_dir, data_dir, "shard_listing", "stream_records"
    )
    add_rows(data_dir, shard_listing=listing[::2], stream_records=records[::2])
    JOBS[job_name](spark, str(data_dir), work_dir)
    add_rows(data_dir, shard_listing=listing[1::2], stream_records=records[1::2])
    assert_rows_equal(
        JOBS[job_name](spark, str(data_dir), work_dir),
        run_named_statement(odd_dir, job_name),
    )


def test_resumed_writer_routes_to_currently_open_shards(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "data"
    work_dir = str(tmp_path / "work")
    job = JOBS["sink_write_records"]
    listing, rows = copy_dataset_without_tables(
        odd_dir, data_dir, "shard_listing", "sink_rows"
    )
    add_rows(data_dir, shard_listing=listing[::2], sink_rows=[])
    job(spark, str(data_dir), work_dir)
    add_rows(data_dir, shard_listing=listing[1::2], sink_rows=rows)
    assert to_multiset(
        job(spark, str(data_dir), work_dir), *SHARD_RECORD_COLUMNS
    ) == to_multiset(job(spark, odd_dir), *SHARD_RECORD_COLUMNS)


def test_sketch_and_trim_reruns_reflect_new_input_and_parameters(
    spark, odd_dir, tmp_path
):
    data_dir = tmp_path / "data"
    sketch_job = JOBS["approx_distinct_keys"]
    trim_job = JOBS["log_retention_trim"]
    (records,) = copy_dataset_without_tables(odd_dir, data_dir, "stream_records")
    for half in records[::2], records[1::2]:
        estimates_df = sketch_job(
            spark, add_rows(data_dir, stream_records=half), str(tmp_path / "sketch")
        )
    assert to_multiset(estimates_df) == to_multiset(sketch_job(spark, odd_dir))
    trim_job(spark, odd_dir, str(tmp_path / "trim"), now=timestamp_at())
    assert_rows_equal(
        trim_job(spark, odd_dir, str(tmp_path / "trim")),
        run_named_statement(odd_dir, "log_retention_trim"),
    )


@pytest.mark.parametrize(
    "name", ["sink_replay_idempotent", "commit_log_purge", "reshard_copy_uniform"]
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, name):
    JOBS[name](spark, odd_dir, str(tmp_path))
    assert_rows_equal(
        JOBS[name](spark, odd_dir, str(tmp_path)), run_named_statement(odd_dir, name)
    )

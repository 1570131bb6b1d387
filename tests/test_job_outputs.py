"""Tests for job behavior beyond the returned result: persisted output, findings and errors."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from braidlog import DataLossError, ListingError, OptionError
from braidlog.__main__ import main
from braidlog.operators import commit_log, findings
from braidlog.plans import (
    archive,
    checkpoints,
    ingest,
    lineage,
    reads,
    reconciling,
    upkeep,
    writes,
)
from braidlog.plans.fleet import Fleet
from braidlog.sources.folder import Folder
from tests.support.tables import (
    add_rows,
    assert_rows_equal,
    timestamp_at,
    to_multiset,
    run_sql,
    format_shard_id,
    run_named_statement,
)

END_OFFSET_COLUMNS = [
    "consumer_id",
    "shard_id",
    "batch_no",
    "iterator_type",
    "iterator_position",
]
FIRST_SHARD_SUFFIX = "000000000000"


def read_findings(spark, work_dir, *columns):
    return to_multiset(findings.table(Folder(spark, work_dir)).read(), *columns)


def test_micro_batch_writes_offsets_records_and_commits_exactly_once(
    spark, odd_dir, tmp_path
):
    def get_write_times():
        tables = ("offsets", "records", "commits")
        return [
            (tmp_path / FIRST_SHARD_SUFFIX / table / "_SUCCESS").stat().st_mtime_ns
            for table in tables
        ]

    end_offsets = reads.micro_batch_commit(spark, odd_dir, str(tmp_path)).toArrow()
    first_write_times = get_write_times()
    assert to_multiset(
        reads.micro_batch_commit(spark, odd_dir, str(tmp_path))
    ) == to_multiset(end_offsets)
    assert get_write_times() == first_write_times == sorted(first_write_times)

    start_offsets = {
        (row["consumer_id"], shard_id, start["iteratorType"], start["iteratorPosition"])
        for row in pq.read_table(tmp_path / FIRST_SHARD_SUFFIX / "offsets").to_pylist()
        for shard_id, start in json.loads(row["offset_json"]).items()
        if shard_id != "metadata"
    }
    reconciled = to_multiset(
        run_named_statement(odd_dir, "reconcile_shards").drop("origin")
    )
    assert len(start_offsets) == end_offsets.num_rows and start_offsets <= set(
        reconciled
    )

    key_columns = ["consumer_id", "shard_id", "sequence_number"]
    fetched = to_multiset(
        pq.read_table(tmp_path / FIRST_SHARD_SUFFIX / "records"), *key_columns
    )
    backlog = to_multiset(run_named_statement(odd_dir, "backlog_records"), *key_columns)
    assert fetched and set(fetched) <= set(backlog)

    commits = pq.read_table(tmp_path / FIRST_SHARD_SUFFIX / "commits")
    assert (
        to_multiset(end_offsets, *END_OFFSET_COLUMNS)
        <= to_multiset(commits, *END_OFFSET_COLUMNS)
        and max(to_multiset(commits, *END_OFFSET_COLUMNS[:3]).values()) == 1
    )
    reported_findings = read_findings(
        spark, tmp_path / FIRST_SHARD_SUFFIX, "severity", "cause"
    )
    error_causes = {
        cause for severity, cause in reported_findings if severity == "error"
    }
    assert error_causes == {"bad_start", "missing_commits", "lost_shard"}


def test_every_lost_shard_is_reported_as_error_or_warning(
    spark, odd_dir, tmp_path, caplog
):
    policies = reconciling.data_loss_policy(spark, odd_dir, str(tmp_path)).collect()
    severity_by_action = {"fail": "error", "warn": "warning"}
    expected = {
        (p.consumer_id, severity_by_action[p.action]): p.lost_shards
        for p in policies
        if p.lost_shards
    }
    assert read_findings(spark, tmp_path, "consumer_id", "severity") == expected
    assert all(
        "shardId-" in message
        for (message,) in read_findings(spark, tmp_path, "message")
    )
    assert {record.levelname for record in caplog.records} >= {"ERROR", "WARNING"}


def test_finished_batch_without_commits_is_reported(spark, odd_dir, tmp_path):
    checkpoints.checkpoint_positions(spark, odd_dir, str(tmp_path))
    broken_consumers = to_multiset(run_named_statement(odd_dir, "broken_consumers"))
    assert (
        broken_consumers
        and read_findings(spark, tmp_path, "consumer_id") == broken_consumers
    )


def test_get_batch_entries_returns_latest_attempt_or_raises_if_missing(spark, tmp_path):
    rows = [
        (
            1,
            4,
            format_shard_id(0),
            attempt,
            "AT_TIMESTAMP",
            str(attempt),
            timestamp_at(),
        )
        for attempt in (1, 0)
    ]
    commits_df = Fleet(spark, add_rows(tmp_path, shard_commits=rows)).commits
    assert to_multiset(
        commit_log.get_batch_entries(commits_df, 1, 4), "iterator_position"
    ) == {("1",): 1}
    with pytest.raises(DataLossError, match="no commits for batch 5"):
        commit_log.get_batch_entries(commits_df, 1, 5)


def test_new_end_offset_replaces_all_earlier_attempts(spark, tmp_path):
    rows = [
        (
            1,
            4,
            format_shard_id(0),
            attempt,
            "AT_TIMESTAMP",
            str(attempt),
            timestamp_at(),
        )
        for attempt in (0, 1)
    ]
    commits_df = Fleet(spark, add_rows(tmp_path, shard_commits=rows)).commits
    end_offsets_df = spark.createDataFrame(
        [(1, format_shard_id(n), 4, "SHARD_END", "") for n in (0, 1)],
        END_OFFSET_COLUMNS,
    )
    merged = to_multiset(
        commit_log.with_next_attempt(commits_df, end_offsets_df),
        "attempt",
        "iterator_type",
    )
    assert merged == {(2, "SHARD_END"): 1, (0, "SHARD_END"): 1}


def test_commit_without_position_is_rejected(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        shard_commits=[
            (1, 4, format_shard_id(0), 0, "AT_TIMESTAMP", None, timestamp_at())
        ],
    )
    with pytest.raises(
        StreamingQueryException, match="consumer 1, batch 4, .* has no position"
    ):
        checkpoints.commit_log_upsert(spark, data_dir)


def test_purge_must_retain_at_least_one_batch(spark, odd_dir):
    with pytest.raises(OptionError, match="At least one batch"):
        checkpoints.commit_log_purge(spark, odd_dir, retained_batches=0)


def test_purge_deletes_entries_from_disk_and_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(3):
        retained_df = checkpoints.commit_log_purge(spark, odd_dir, str(tmp_path))
    stored_row_count = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    )
    assert (
        stored_row_count
        == retained_df.count()
        < run_named_statement(odd_dir, "commit_entries").num_rows
    )


def test_rollback_preserves_other_files_and_is_idempotent(spark, odd_dir, tmp_path):
    report = checkpoints.checkpoint_rollback(spark, odd_dir, str(tmp_path)).collect()
    removed_files = {
        (row.consumer_id, path) for row in report for path in row.removed_paths
    }
    original_files = to_multiset(run_sql(odd_dir, "FROM checkpoint_files"))
    stored_files = to_multiset(
        spark.read.parquet(
            str(tmp_path / FIRST_SHARD_SUFFIX / "files" / FIRST_SHARD_SUFFIX)
        )
    )
    assert {row.action for row in report} == {"ok", "rolled_back", "beyond_repair"}
    assert (
        set(stored_files)
        == {file for file in original_files if file[:2] not in removed_files}
        != set(original_files)
    )
    rerun_df = checkpoints.checkpoint_rollback(spark, odd_dir, str(tmp_path))
    assert set(to_multiset(rerun_df, "removed_paths")) == {((),)}


def test_stream_stream_join_supports_hdfs_backed_state_store(spark, odd_dir, configure):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    configure({"spark.sql.streaming.stateStore.providerClass": provider})
    joined_df = archive.stream_command_ack_join(spark, odd_dir)
    assert_rows_equal(
        joined_df, run_named_statement(odd_dir, "stream_command_ack_join")
    )


def test_replay_position_filters_are_pushed_down_to_scan(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = (
        reads.replay_finished_batch(spark, odd_dir)._jdf.queryExecution().executedPlan()
    )
    scan = next(
        line for line in plan.toString().splitlines() if "stream_records" in line
    )
    pushed_filters = scan.partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(stream_name" in pushed_filters
        and "LessThanOrEqual(shard_id" in pushed_filters
    )


def test_strict_mode_error_identifies_unclosed_parent(spark, odd_dir):
    stream, parent, child = min(
        to_multiset(run_named_statement(odd_dir, "shard_unclosed_parents"))
    )
    with pytest.raises(
        ListingError, match=f"Parent {parent} of {child} in stream {stream}"
    ):
        lineage.shard_unclosed_parents(spark, odd_dir, strict=True)


def test_exported_files_contain_all_records_in_order(
    spark, odd_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    upkeep.shard_ordered_export(spark, odd_dir, str(tmp_path))
    files = sorted((tmp_path / FIRST_SHARD_SUFFIX / "export").glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        (row["stream_name"], row["shard_id"], int(row["sequence_number"]))
        for row in rows
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert_rows_equal(
        spark.read.parquet(*map(str, files)), run_sql(odd_dir, "FROM stream_records")
    )


def test_retention_trim_is_idempotent(spark, odd_dir, tmp_path):
    upkeep.log_retention_trim(spark, odd_dir, str(tmp_path))
    (tmp_path / "stream_records.parquet").symlink_to(
        tmp_path / FIRST_SHARD_SUFFIX / "trimmed"
    )
    (tmp_path / "stream_catalog.parquet").symlink_to(
        f"{odd_dir}/stream_catalog.parquet"
    )
    assert to_multiset(Fleet(spark, str(tmp_path)).records) < to_multiset(
        Fleet(spark, odd_dir).records
    )
    assert set(
        to_multiset(upkeep.log_retention_trim(spark, str(tmp_path)), "removed_records")
    ) == {(0,)}


def test_rejected_rows_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    writes.sink_rejected_rows(spark, odd_dir, str(tmp_path))
    rows = run_named_statement(odd_dir, "outgoing_rows")
    columns = ["row_id", "partition_key", "data", "reason"]
    rejected_rows = rows.filter(rows["reason"].is_valid())
    quarantine = pq.read_table(tmp_path / FIRST_SHARD_SUFFIX / "quarantine")
    assert to_multiset(quarantine, *columns) == to_multiset(rejected_rows, *columns)


def test_every_json_stream_payload_is_decoded_or_quarantined(spark, odd_dir, tmp_path):
    key_columns = ["stream_name", "shard_id", "sequence_number", "sub_sequence"]
    event_keys = to_multiset(
        ingest.stream_json_decode(spark, odd_dir, str(tmp_path)), *key_columns
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "decoded")).where(
        "table = 'quarantine'"
    )
    payloads = to_multiset(
        run_named_statement(odd_dir, "user_records"), *key_columns, "data"
    )
    invalid_payloads = [
        row
        for row in payloads
        if row[0].lower() == "orders" and row[:4] not in event_keys
    ]
    assert to_multiset(quarantine_df, *key_columns, "data") == dict.fromkeys(
        invalid_payloads, 1
    )


def test_cli_runs_job_with_parameters(spark, odd_dir, tmp_path):
    main(
        [
            "read_from_timestamp",
            odd_dir,
            "--since",
            "2025-01-01",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert (
        pq.read_table(tmp_path / "out").num_rows
        == run_named_statement(odd_dir, "user_records").num_rows
    )

"""Test jobs against hand-computed results for a small consumer fleet."""

import json

import pyarrow.parquet as pq
import pytest

from braidlog.plans import checkpoints, deployments, reads, reconciling, writes
from tests.support.tables import add_rows, timestamp_at, to_multiset, format_shard_id

AFTER = "AFTER_SEQUENCE_NUMBER"
ENDED = ("SHARD_END", "")
OLDEST = ("TRIM_HORIZON", "")
HALF, LAST = 2**127, 2**128 - 1


def offset_text(batch_no, iterator_type, iterator_position):
    metadata = {"batchId": str(batch_no), "streamName": "s"}
    position = {"iteratorType": iterator_type, "iteratorPosition": iterator_position}
    return json.dumps({"metadata": metadata, format_shard_id(0): position})


def build_batch_files(batch_no, start, end=None):
    files = {f"offsets/{batch_no}": "v1\n{}\n" + offset_text(batch_no, AFTER, start)}
    if end:
        position = {
            "shardId": format_shard_id(0),
            "iteratorType": AFTER,
            "iteratorPosition": end,
        }
        files[f"sources/0/shard-commit/{batch_no}/{format_shard_id(0)}"] = json.dumps(
            position
        )
        files[f"commits/{batch_no}"] = "v1\n{}"
    return files


# Consumer 1 committed batch 10, consumer 2 was interrupted during batch 5, and consumer 3 has an
# intentionally corrupt shard commit file.
CHECKPOINT_FOLDERS = {
    1: build_batch_files(9, "1", "damaged") | build_batch_files(10, "8", "9"),
    2: build_batch_files(4, "1", "10") | build_batch_files(5, "10"),
    3: build_batch_files(0, "1", "damaged"),
}


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    """Create input tables for a stream where shard 0 was split into shards 1 and 2.

    Shard 0 contains sequence numbers 9, 10, 11 and 100, shard 1 contains 200, and shard 2 is empty.
    """
    sequence_numbers = [9, 10, 11, 100, 200]
    fetch_limits = {1: 2, 2: 9, 3: 9}
    return add_rows(
        tmp_path_factory.mktemp("worked"),
        shard_listing=[
            ("s", format_shard_id(0), None, None, "0", str(LAST), "1", "150"),
            (
                "s",
                format_shard_id(1),
                format_shard_id(0),
                None,
                "0",
                str(HALF - 1),
                "151",
                None,
            ),
            (
                "s",
                format_shard_id(2),
                format_shard_id(0),
                None,
                str(HALF),
                str(LAST),
                "151",
                None,
            ),
        ],
        stream_records=[
            ("s", format_shard_id(n // 200), str(n), "k", timestamp_at(), b"")
            for n in sequence_numbers
        ],
        consumers=[
            (n, "s", timestamp_at(), "earliest", None, limit, None)
            for n, limit in fetch_limits.items()
        ],
        offset_log=[
            (1, 0, offset_text(0, *OLDEST), timestamp_at(), timestamp_at()),
            (1, 1, offset_text(1, AFTER, "10"), timestamp_at(), timestamp_at()),
            (3, 0, offset_text(0, *OLDEST), timestamp_at(), timestamp_at()),
        ],
        shard_commits=[
            (1, 0, format_shard_id(0), 0, AFTER, "10", timestamp_at()),
            (1, 1, format_shard_id(0), 1, AFTER, "9", timestamp_at()),
            (1, 1, format_shard_id(0), 0, AFTER, "11", timestamp_at()),
        ],
        checkpoint_files=[
            (n, *file, timestamp_at())
            for n, files in CHECKPOINT_FOLDERS.items()
            for file in files.items()
        ],
        sink_rows=[
            (1, 7, 0, 0, "s", "k", b"a"),
            (2, 7, 0, 0, "s", None, b"b"),
            (3, 7, 1, 0, "s", "k", b"a"),
            (4, 7, 2, 0, "s", "k", b"a"),
        ],
    )


def ends(df):
    return {(row[0], int(row[1][-12:])): row[2:] for row in df.collect()}


def test_reconcile_shards_keeps_entries_and_adds_open_shards_with_ancestors(
    spark, fleet
):
    actual = to_multiset(
        reconciling.reconcile_shards(spark, fleet), "consumer_id", "shard_id", "origin"
    )
    assert sorted(actual) == [
        (1, format_shard_id(0), "kept"),
        (1, format_shard_id(1), "new_open"),
        (1, format_shard_id(2), "new_open"),
        (2, format_shard_id(0), "new_ancestor"),
        (2, format_shard_id(1), "new_open"),
        (2, format_shard_id(2), "new_open"),
    ]


def test_micro_batch_commit_advances_offsets_and_is_idempotent(spark, fleet, tmp_path):
    first, second, replayed = (
        ends(reads.micro_batch_commit(spark, fleet, str(tmp_path), step))
        for step in (0, 1, 0)
    )
    assert (
        first
        == replayed
        == {
            (1, 0): (2, 2, AFTER, "11"),
            (1, 1): (2, 1, AFTER, "200"),
            (1, 2): (2, 0, *OLDEST),
            (2, 0): (0, 4, *ENDED),
            (2, 1): (0, 1, AFTER, "200"),
            (2, 2): (0, 0, *OLDEST),
        }
    )
    assert (second[1, 0], second[1, 1]) == ((3, 1, *ENDED), (3, 0, AFTER, "200"))


def test_commit_log_audit_detects_offset_regression_and_missing_commit(spark, fleet):
    actual = sorted(to_multiset(checkpoints.commit_log_audit(spark, fleet)))
    assert actual == [
        (1, 1, format_shard_id(0), "moved_back"),
        (3, 0, format_shard_id(0), "missing_entry"),
    ]


def test_sink_fail_on_error_retries_failed_batch_and_skips_it_once_written(
    spark, fleet
):
    assert sorted(to_multiset(writes.sink_fail_on_error(spark, fleet))) == [
        (7, 0, 0, "failed", 2, 0, 2),
        (7, 1, 0, "written", 1, 1, None),
        (7, 2, 0, "skipped", 1, 0, None),
    ]


def test_checkpoint_upgrade_resumes_in_place_and_supports_rollback(
    spark, fleet, tmp_path
):
    end_offsets = ends(
        checkpoints.checkpoint_upgrade_in_place(spark, fleet, str(tmp_path))
    )
    assert (end_offsets[1, 0], end_offsets[2, 0]) == (
        (11, 2, AFTER, "11"),
        (6, 2, *ENDED),
    )
    assert {consumer_id for consumer_id, _ in end_offsets} == {1, 2}

    new_files = list(to_multiset(pq.read_table(tmp_path / "000000000000" / "files")))
    assert len(new_files) == 10 and not any(
        path in CHECKPOINT_FOLDERS[consumer_id] for consumer_id, path, *_ in new_files
    )
    existing_files = list(
        to_multiset(pq.read_table(f"{fleet}/checkpoint_files.parquet"))
    )
    combined_dir = add_rows(
        tmp_path / "both", checkpoint_files=existing_files + new_files
    )
    states = to_multiset(
        checkpoints.checkpoint_rollback(spark, combined_dir), "action", "last_batch_no"
    )
    assert sorted(states) == [("beyond_repair", 0), ("ok", 6), ("ok", 11)]


def test_consumers_resume_from_checkpoints_on_disk(spark, fleet, tmp_path):
    for consumer_id, files in CHECKPOINT_FOLDERS.items():
        for relative_path, content in files.items():
            path = tmp_path / str(consumer_id) / relative_path
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(content)
    records_df = deployments.stream_resume_consumers(
        spark, fleet, checkpoints_dir=str(tmp_path)
    )
    delivered = sorted(
        (row.consumer_id, int(row.sequence_number)) for row in records_df.collect()
    )
    assert delivered == [
        (1, 10),
        (1, 11),
        (1, 100),
        (1, 200),
        (2, 11),
        (2, 100),
        (2, 200),
    ]

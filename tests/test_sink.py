from hashlib import md5

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from braidlog import ListingError, OptionError, RefusedRowsError, Sink, Source
from braidlog.sources.folder import Folder
from braidlog.streaming.running import catch_up
from tests.support import wire
from tests.support.streams import load, numbers, put_records, create_sink_rows
from tests.support.tables import to_multiset, format_shard_id

INPUT_SCHEMA = "partitionKey string, data binary"


def create_sink(log, **options):
    return Sink(log.spark, {"path": log.folder, "streamName": "numbers", **options})


def create_source(log):
    return Source(
        log.spark, path=log.folder, streamName="numbers", startingPosition="earliest"
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"streamName": None}, "streamName is required"),
        ({"STREAMNAME": " "}, "streamName is required"),
        ({"path": ""}, "path is required"),
        ({"path": "/no/such/log"}, "no streams at"),
        ({"log.executor.aggregationEnabled": "yes"}, "true or false"),
    ],
)
def test_rejects_invalid_options(log, options, message):
    with pytest.raises(OptionError, match=message):
        create_sink(log, **options)


@pytest.mark.parametrize("column", ["partitionKey", "data"])
def test_requires_string_or_binary_key_and_data_columns(log, column):
    stream_df = create_source(log).stream()
    with pytest.raises(OptionError, match=f"needs a column {column}"):
        create_sink(log).writer(stream_df.drop(column))
    with pytest.raises(
        OptionError, match=f"{column} must be string or binary, not int"
    ):
        create_sink(log).writer(stream_df.withColumn(column, F.lit(1)))


def test_routes_rows_by_key_and_preserves_order(spark, log, any_scale):
    load(log, [(0, 10**10, b"-1")])
    input_df = create_sink_rows(spark, range(20)).withColumn(
        "partitionKey", F.col("data").cast("binary")
    )
    create_sink(log).write(input_df.withColumn("other", F.lit(1.5)))
    put_records(log, range(20, 40))
    stored_rows = sorted(
        log.records().collect(), key=lambda row: int(row.sequence_number)
    )
    assert [int(row.data) for row in stored_rows] == list(range(-1, 40))
    assert all(
        row.shard_id == format_shard_id(md5(row.data).digest()[0] // 128)
        for row in stored_rows[1:]
    )


def test_aggregated_rows_round_trip_within_frame_size_limit(spark, log, any_scale):
    sizes = [0, 1, 127, 128, 16_384, 300_000, 300_000, 524_240, 524_300, 2**20]
    payloads = [b"\xff" * size for size in sizes] + [
        wire.frame(("k", b"x")),
        b"same",
    ] * 300
    input_df = spark.createDataFrame(
        [(f"é{n % 3}", data) for n, data in enumerate(payloads)], INPUT_SCHEMA
    )
    create_sink(log, aggregationEnabled=" TRUE ").write(input_df)
    stored_payloads = [row.data for row in log.records().collect()]
    assert len(stored_payloads) < 20 and max(map(len, stored_payloads)) <= 2**20
    assert to_multiset(
        create_source(log).read(), "partitionKey", "data"
    ) == to_multiset(input_df)


def test_invalid_rows_fail_batch_or_are_quarantined(spark, log):
    input_df = spark.createDataFrame(
        [("1", b"1"), ("", b"2"), ("3", None)], INPUT_SCHEMA
    )
    with pytest.raises(RefusedRowsError, match="empty_key: 1, null_data: 1"):
        create_sink(log, writerId="w").write(input_df, 0)
    assert not log.has_records()
    create_sink(log, writerId="w", failOnRefusedRows=False).write(input_df, 0)
    assert numbers(log.records().collect()) == [1]
    assert set(to_multiset(log.refused(), "data", "reason")) == {
        (b"2", "empty_key"),
        (None, "null_data"),
    }


def test_failed_write_commits_nothing_and_can_be_retried(spark, log):
    data = F.when(F.col("id") == 99, F.raise_error("lost")).otherwise(
        F.col("id").cast("string")
    )
    failing_df = spark.range(100).select(
        data.alias("data"), F.lit("k").alias("partitionKey")
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        create_sink(log, writerId="w").write(failing_df, 0)
    assert not log.has_records()
    create_sink(log, writerId="w").write(create_sink_rows(spark, [1]), 0)
    assert numbers(log.records().collect()) == [1]


def test_batch_writes_are_idempotent_per_writer_across_restarts(spark, log):
    for value, (writer_id, batch_id) in enumerate(
        [("a", 1), ("a", 1), ("a", 0), ("b", 0), ("a", 2)]
    ):
        create_sink(log, writerId=writer_id).write(
            create_sink_rows(spark, [value]), batch_id
        )
    assert numbers(log.records().collect()) == [0, 3, 4]


@pytest.mark.parametrize(
    ("mode", "written"),
    [("append", [1, 1, 2]), ("update", [1, 2]), ("complete", [1, 1, 2])],
)
def test_all_output_modes_are_idempotent_on_replay(spark, log, tmp_path, mode, written):
    def run_relay():
        stream_df = create_source(log).stream()
        stream_df = (
            stream_df
            if mode == "append"
            else stream_df.groupBy("partitionKey", "data").count()
        )
        writer = create_sink(log, streamName="copy").writer(stream_df).outputMode(mode)
        catch_up(writer, Folder(spark, tmp_path))

    log.create_streams(["copy"], shards=1)
    put_records(log, [1, 1])
    run_relay()
    for path in (tmp_path / "checkpoint" / "commits").iterdir():
        path.unlink()
    put_records(log, [2])
    run_relay()
    assert numbers(log.records().where("stream_name = 'copy'").collect()) == written


def test_write_is_rerouted_after_concurrent_resharding(spark, log, monkeypatch):
    stale_heads = [log.head()]
    log.merge_shards("numbers", format_shard_id(0), format_shard_id(1))
    sink = create_sink(log)
    original_head = type(log).head
    monkeypatch.setattr(
        type(log),
        "head",
        lambda self: stale_heads.pop() if stale_heads else original_head(self),
    )
    sink.write(create_sink_rows(spark, range(5)))
    assert to_multiset(log.records(), "shard_id") == {(format_shard_id(2),): 5}


def test_rejects_invalid_shard_listing_changes(log):
    with pytest.raises(ListingError, match="exists already"):
        log.create_streams(["numbers"], shards=1)
    with pytest.raises(ListingError, match="does not divide"):
        log.split_shard("numbers", format_shard_id(0), 2**127)
    log.split_shard("numbers", format_shard_id(0), 5)
    with pytest.raises(ListingError, match="no neighbours"):
        log.merge_shards("numbers", format_shard_id(2), format_shard_id(1))
    with pytest.raises(ListingError, match="does not have the open shards"):
        log.merge_shards("numbers", format_shard_id(0), format_shard_id(1))

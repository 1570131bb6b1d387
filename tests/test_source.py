import json
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from braidlog import Log, OptionError, Source, schemas
from braidlog.plans.ingest import FetchJob, IngestJob, MirrorJob
from braidlog.sources.folder import Folder
from braidlog.streaming.options import Options
from braidlog.streaming.pace import FetchLimits
from braidlog.streaming.running import (
    append_rows,
    get_checkpoint_folder,
    drain,
    overwrite_rows,
    running,
)
from tests.support import wire
from tests.support.streams import BatchCollector, load, numbers, put_records
from tests.support.tables import timestamp_at, millis, format_shard_id

AFTER = "AFTER_SEQUENCE_NUMBER"
SHARD_END_POSITION = ("SHARD_END", "")
TRIM_HORIZON_POSITION = ("TRIM_HORIZON", "")


def build_plain_records(shard_no, sequence_numbers):
    return [(shard_no, number, b"%d" % number) for number in sequence_numbers]


def offset_text(**positions):
    shard_offsets = {
        format_shard_id(shard_no): {
            "iteratorType": iterator_type,
            "iteratorPosition": str(position),
        }
        for shard_no, (iterator_type, position) in enumerate(positions.items())
    }
    return json.dumps(
        {"metadata": {"batchId": "5", "streamName": "other"}, **shard_offsets}
    )


def test_schema_is_fixed_and_option_names_are_case_insensitive(spark, log):
    source = Source(spark, {"ENDPOINTURL": log.folder, "streamname": "numbers"})
    assert source.stream().isStreaming
    assert source.read().dtypes == source.stream().dtypes
    assert source.stream().dtypes == [
        ("data", "binary"),
        ("streamName", "string"),
        ("partitionKey", "string"),
        ("sequenceNumber", "string"),
        ("approximateArrivalTimestamp", "timestamp"),
    ]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"streamName": None}, "streamName is required"),
        ({"streamName": ""}, "streamName is required"),
        ({"streamName": "numbers, letters"}, "no stream letters"),
        ({"path": None}, "path is required"),
        ({"path": "/no/such/log"}, "no log at"),
        ({"schema": "value int"}, "fixed schema"),
        ({"startingPosition": ""}, "start option"),
        ({"startingPosition": '{"a":5}'}, "start option"),
        ({"startingPosition": offset_text(somewhere=1)}, "start option"),
        ({"failOnDataLoss": "maybe"}, "true or false"),
        ({"log.executor.maxFetchRecordsPerShard": 0}, "from 1 up"),
        ({"client.describeShardInterval": "-1s"}, "time such as"),
        ({"maxFetchRecordsPerShard": 5}, "use for_each_batch"),
        ({"describeShardInterval": "1h"}, "use for_each_batch"),
        ({"addIdleTimeBetweenReads": True}, "use for_each_batch"),
        ({"avoidEmptyBatches": False}, "use for_each_batch"),
    ],
)
def test_rejects_invalid_options(spark, log, options, message):
    with pytest.raises(OptionError, match=message):
        Source(
            spark, **{"path": log.folder, "streamName": "numbers", **options}
        ).stream()


def test_logs_unknown_option_names_without_values(spark, log, caplog):
    # The key is a dummy value, not a real credential.
    Source(spark, path=log.folder, streamName="numbers", secretKey="not-a-real-key")
    assert "secretKey" in caplog.text and "not-a-real-key" not in caplog.text


def test_stateful_query_reads_only_named_stream_and_restores_state(
    spark, log, tmp_path
):
    def run_count_query():
        source = Source(
            spark, path=log.folder, streamName="numbers", startingPosition=" EARLIEST "
        )
        counts_df = source.stream().groupBy(F.col("data").cast("string")).count()
        return dict(
            overwrite_rows(counts_df, Folder(spark, tmp_path), "counts").collect()
        )

    log.create_streams(["Numbers"], shards=1)
    put_records(log, [9], streamName="Numbers")
    put_records(log, [1, 2, 2], aggregationEnabled=True)
    assert run_count_query() == {"1": 1, "2": 2}
    put_records(log, [2, 3])
    assert run_count_query() == {"1": 1, "2": 3, "3": 1}


def test_starting_position_defaults_to_latest_and_persists_across_restarts(
    spark, log, tmp_path
):
    work_dir = Folder(spark, tmp_path)
    checkpoint = get_checkpoint_folder(work_dir)
    options = {
        "path": log.folder,
        "streamName": "numbers",
        "checkpointLocation": checkpoint,
    }
    put_records(log, [0])
    source = Source(spark, options)
    put_records(log, [1, 2])
    assert numbers(append_rows(source.stream(), work_dir, "out").collect()) == [1, 2]
    put_records(log, [3])
    assert numbers(
        append_rows(Source(spark, options).stream(), work_dir, "out").collect()
    ) == [1, 2, 3]


def test_all_read_modes_agree_for_every_iterator_type(spark, log, tmp_path):
    for parent, hash_key in [(0, 1), (3, 2), (5, 3)]:
        log.split_shard("numbers", format_shard_id(parent), hash_key)
    load(
        log,
        [
            record
            for shard_no in range(7)
            for record in build_plain_records(shard_no, [9, 10, 11, 100])
        ],
    )
    start_offset = offset_text(
        trim_horizon="",
        At_Sequence_Number=10,
        AFTER_SEQUENCE_NUMBER="010",
        AT_TIMESTAMP=millis(timestamp_at(seconds=10)),
        SHARD_END="",
        LATEST="",
    )
    reader = BatchCollector(
        log,
        startingPosition=start_offset,
        startingTimestamp=millis(timestamp_at(seconds=12)),
    )
    reader.drain()
    streamed_df = append_rows(reader.source.stream(), Folder(spark, tmp_path), "out")
    expected = [
        [9, 10, 11, 100],
        [10, 11, 100],
        [11, 100],
        [10, 11, 100],
        [],
        [100],
        [100],
    ]
    for rows in reader.rows(), reader.source.read().collect(), streamed_df.collect():
        by_shard = [
            numbers(row for row in rows if row.shardId == format_shard_id(n))
            for n in range(7)
        ]
        assert by_shard == expected


def test_batches_are_capped_and_ordered_without_splitting_frames(log, any_scale):
    frame = wire.frame(("a", b"91"), ("b", b"92"), ("a", b"93"))
    load(
        log,
        [
            *build_plain_records(0, [100, 10, 8, 11]),
            (0, 9, frame),
            *build_plain_records(1, [6, 5]),
        ],
    )
    reader = BatchCollector(log, maxFetchRecordsPerShard=2, maxRecordPerRead=1)
    reader.drain()

    def get_values_by_batch(shard_no):
        batches = reader.batches.values()
        return [
            [int(r.data) for r in rows if r.shardId == format_shard_id(shard_no)]
            for rows in batches
        ]

    assert get_values_by_batch(0) == [[8, 91, 92, 93], [10, 11], [100]]
    assert get_values_by_batch(1) == [[5, 6], [], []]
    assert reader.positions(1) == {0: (AFTER, "11"), 1: (AFTER, "6")}
    assert sorted(row.records for row in reader.source.positions().collect()) == [2, 5]


def test_stateful_query_with_capped_batches_recovers_from_failure(log):
    totals, failing_batch_ids = [], [1]

    def collect_total(result_df, batch_id):
        (row,) = result_df.collect()
        if batch_id in failing_batch_ids:
            raise RuntimeError(f"batch {failing_batch_ids.pop()} fails once")
        totals.append(row.total)

    def run_query():
        total = F.sum(F.col("data").cast("string").cast("int")).alias("total")
        with BatchCollector(log, maxFetchRecordsPerShard=2).source.feed(
            lambda df: df.agg(total)
            .writeStream.outputMode("complete")
            .foreachBatch(collect_total)
        ) as query:
            query.processAllAvailable()

    load(log, build_plain_records(0, [1, 2, 3, 4, 5]) + build_plain_records(1, [100]))
    with pytest.raises(StreamingQueryException, match="fails once"):
        run_query()
    run_query()
    assert totals == [103, 110, 115]


def test_backlog_delays_new_records_only_in_same_shard(log):
    load(log, build_plain_records(0, [1, 2, 3]))
    reader = BatchCollector(log, maxFetchRecordsPerShard=1)

    def collect_and_update_log(batch_df, batch_id):
        reader.keep(batch_df, batch_id)
        if batch_id == 0:
            load(log, build_plain_records(0, [4]) + build_plain_records(1, [7]))
            log.merge_shards("numbers", format_shard_id(0), format_shard_id(1))

    drain(reader.source.for_each_batch(collect_and_update_log))
    assert [numbers(rows) for rows in reader.batches.values()] == [
        [1],
        [2, 7],
        [3],
        [4],
    ]
    assert reader.positions(2) == {
        0: (AFTER, "3"),
        1: SHARD_END_POSITION,
        2: TRIM_HORIZON_POSITION,
    }
    assert reader.positions() == {
        0: SHARD_END_POSITION,
        1: SHARD_END_POSITION,
        2: TRIM_HORIZON_POSITION,
    }


def test_restart_resumes_from_checkpoint_without_empty_batches(log):
    put_records(log, range(5))
    assert BatchCollector(log).drain() == [0, 1, 2, 3, 4]
    put_records(log, [5, 6])
    assert BatchCollector(log, startingPosition="latest").drain() == [5, 6]
    assert BatchCollector(log).drain() == []
    assert (Folder(log.spark, f"{log.folder}-checkpoint") / "offsets").numbers() == [
        0,
        1,
    ]


def test_batches_from_partitioned_table_contain_only_named_stream(spark, tmp_path):
    rows = [
        (name, format_shard_id(0), "1", "key", timestamp_at(), b"%d" % len(name))
        for name in ("numbers", "other")
    ]
    table_path = str(tmp_path / "a table")
    spark.createDataFrame(rows, schemas.RECORDS).write.parquet(
        table_path, partitionBy="stream_name"
    )
    assert BatchCollector(Log(spark, table_path)).drain() == [7]


def test_reloaded_records_are_not_redelivered(log):
    load(log, build_plain_records(0, [9, 10]))
    BatchCollector(log).drain()
    load(log, build_plain_records(0, [9, 10, 11]))
    assert BatchCollector(log).drain() == [11]


@pytest.mark.parametrize(("cap", "failing", "again"), [(9, 0, [1, 2, 3]), (2, 1, [3])])
def test_failed_batch_is_replayed_with_same_rows(log, cap, failing, again):
    def fail_batch(_batch_df, batch_id):
        if batch_id == failing:
            raise RuntimeError("the table is away")

    load(log, build_plain_records(0, [1, 2, 3]))
    with pytest.raises(StreamingQueryException, match="the table is away"):
        drain(
            BatchCollector(log, maxFetchRecordsPerShard=cap).source.for_each_batch(
                fail_batch
            )
        )
    load(log, build_plain_records(0, [4]))
    reader = BatchCollector(log)
    reader.drain()
    delivered = {batch_id: numbers(rows) for batch_id, rows in reader.batches.items()}
    assert delivered == {failing: again, failing + 1: [4]}


def test_running_query_handles_shard_merge_and_split(log):
    reader = BatchCollector(log)
    with running(reader.source.for_each_batch(reader.keep)) as query:
        put_records(log, range(30))
        log.merge_shards("numbers", format_shard_id(0), format_shard_id(1))
        put_records(log, range(30, 60))
        log.split_shard("numbers", format_shard_id(2), 2**127)
        put_records(log, range(60, 100))
        query.processAllAvailable()
    assert numbers(reader.rows()) == list(range(100))
    iterator_types = {
        shard_no: iterator_type
        for shard_no, (iterator_type, _) in reader.positions().items()
    }
    assert iterator_types == {
        0: "SHARD_END",
        1: "SHARD_END",
        2: "SHARD_END",
        3: AFTER,
        4: AFTER,
    }


def test_records_are_deferred_until_shard_is_listed(log):
    full_listing_df = log.listing()
    log.publish_listing(full_listing_df.where(F.col("shard_id") == format_shard_id(0)))
    load(
        log,
        build_plain_records(0, [1])
        + build_plain_records(1, [2])
        + build_plain_records(8, [3]),
    )
    assert BatchCollector(log).drain() == [1]
    log.publish_listing(full_listing_df)
    assert BatchCollector(log).drain() == [2]


def test_expired_shard_fails_query_unless_data_loss_is_allowed(log, caplog):
    load(log, build_plain_records(0, [1]) + build_plain_records(1, [2]))
    BatchCollector(log).drain()
    log.publish_listing(log.listing().where(F.col("shard_id") == format_shard_id(0)))
    with pytest.raises(
        StreamingQueryException,
        match=f"{format_shard_id(1)} of stream numbers has expired",
    ):
        BatchCollector(log).drain()
    load(log, build_plain_records(0, [3]))
    reader = BatchCollector(log, failOnDataLoss="false")
    assert reader.drain() == [3]
    assert reader.positions() == {0: (AFTER, "3")}
    assert "records may have been missed" in caplog.text


def test_resumes_from_per_shard_commit_files_without_modifying_them(log):
    def build_shard_commit(batch_id, shard_no, iterator_type, position):
        commit = {
            "shardId": format_shard_id(shard_no),
            "iteratorType": iterator_type,
            "iteratorPosition": position,
        }
        return {
            f"sources/0/shard-commit/{batch_id}/{format_shard_id(shard_no)}": json.dumps(
                commit
            )
        }

    # Shard 0 was fully consumed earlier; shard 4 was created and closed while the query was down.
    log.split_shard("numbers", format_shard_id(0), 5)
    log.merge_shards("numbers", format_shard_id(3), format_shard_id(1))
    log.split_shard("numbers", format_shard_id(4), 9)
    load(
        log,
        [
            record
            for n in range(6)
            for record in build_plain_records(n, [10 * n + 1, 10 * n + 2])
        ],
    )
    files = {
        "offsets/7": "v1\n{}\n" + offset_text(),
        "commits/7": "v1\n{}",
        **build_shard_commit(7, 1, AFTER, "11"),
        **build_shard_commit(7, 2, AFTER, "22"),
        **build_shard_commit(7, 3, *SHARD_END_POSITION),
        "offsets/8": "v1\n{}\n" + offset_text(),
        **build_shard_commit(8, 1, *SHARD_END_POSITION),
    }
    checkpoint = Path(f"{log.folder}-checkpoint")
    for name, text in files.items():
        (checkpoint / name).parent.mkdir(parents=True, exist_ok=True)
        (checkpoint / name).write_text(text)

    reader = BatchCollector(log)
    assert reader.drain() == [12, 41, 42, 51, 52] and list(reader.batches) == [8]
    load(log, build_plain_records(2, [23]))
    assert BatchCollector(log).drain() == [23]
    assert {name: (checkpoint / name).read_text() for name in files} == files


def test_emits_empty_batches_when_enabled_and_purges_old_plans(
    log, configure, tmp_path
):
    configure({"spark.sql.streaming.minBatchesToRetain": "2"})
    put_records(log, [1])
    reader = BatchCollector(
        log, avoidEmptyBatches=False, progressPath=tmp_path / "progress"
    )
    with running(reader.source.for_each_batch(reader.keep)) as query:
        while len(reader.batches) < 7 and query.isActive:
            time.sleep(0.1)
    assert [numbers(reader.batches[n]) for n in range(3)] == [[1], [], []]
    retained_batch_ids = Folder(log.spark, tmp_path / "progress").numbers()
    assert retained_batch_ids[0] == 0 and retained_batch_ids[1] > 2


def test_stores_only_backlog_payloads_and_removes_them_after_drain(spark, log):
    checkpoint = Path(f"{log.folder}-checkpoint")
    backlog_rows = []

    def inspect_backlog(batch_df, batch_id):
        if batch_id == 0:
            backlog_rows.extend(
                spark.read.parquet(str(next(checkpoint.rglob("backlog")))).collect()
            )
            assert any("part=records" in path for path in batch_df.inputFiles())

    load(log, build_plain_records(0, [1, 2, 3, 4, 5]) + build_plain_records(1, [6, 7]))
    BatchCollector(log, maxFetchRecordsPerShard=2).source.drain(inspect_backlog)
    assert numbers(row for row in backlog_rows if row.data) == [3, 4, 5]
    assert not list(checkpoint.rglob("page=*"))


def test_batch_planning_does_not_read_payloads(spark, log):
    # The payloads deliberately have the wrong type, so any attempt to read them fails.
    records_df = spark.createDataFrame(
        [("numbers", format_shard_id(0), "1", "key", timestamp_at(), b"")],
        schemas.RECORDS,
    )
    log.load(records_df.withColumn("data", F.lit(7)))
    reader = BatchCollector(log, deaggregate=False)
    counts = []
    reader.source.drain(lambda batch_df, _batch_id: counts.append(batch_df.count()))
    assert counts == [1] and reader.positions()[0] == (AFTER, "1")


def test_backlog_pages_from_previous_run_are_reported_but_not_deleted(log):
    def fail_batch(_batch_df, _batch_id):
        raise RuntimeError("the table is away")

    load(log, build_plain_records(0, [1, 2]))
    with pytest.raises(StreamingQueryException):
        BatchCollector(log, maxFetchRecordsPerShard=1).source.drain(fail_batch)
    reader = BatchCollector(log, maxFetchRecordsPerShard=1)
    assert reader.drain() == [1, 2]
    assert [path.rpartition("/")[2] for path in reader.source.leftovers()] == [
        "page=0",
        "page=1",
    ]


def test_each_shard_in_batch_is_sorted_within_one_partition(log, any_scale, configure):
    def collect_batch(batch_df, _batch_id):
        rows.extend(
            batch_df.select("shardId", F.spark_partition_id(), "data").collect()
        )

    configure({"spark.sql.adaptive.enabled": "false"})
    load(log, build_plain_records(0, range(300, 0, -1)) + build_plain_records(1, [7]))
    rows = []
    BatchCollector(log, deaggregate=False).source.drain(collect_batch)
    assert len({row[:2] for row in rows}) == 2
    assert [int(row.data) for row in rows if row.shardId == format_shard_id(0)] == list(
        range(1, 301)
    )


def test_describe_shard_interval_controls_discovery_without_delaying_batches(log):
    full_listing_df = log.listing()
    log.publish_listing(full_listing_df.where(F.col("shard_id") == format_shard_id(0)))
    load(
        log,
        build_plain_records(0, [1, 2, 3])
        + build_plain_records(1, [4])
        + build_plain_records(2, [5]),
    )
    slow_reader = BatchCollector(
        log, describeShardInterval="1h", maxFetchRecordsPerShard=1
    )
    with running(slow_reader.source.for_each_batch(slow_reader.keep)) as query:
        query.processAllAvailable()
        log.publish_listing(full_listing_df)
        query.processAllAvailable()
    assert [numbers(rows) for rows in slow_reader.batches.values()] == [[1], [2], [3]]

    fast_reader = BatchCollector(log, describeShardInterval="8s")
    deadline = time.monotonic() + 120
    with running(fast_reader.source.for_each_batch(fast_reader.keep)) as query:
        query.processAllAvailable()
        assert numbers(fast_reader.rows()) == [4]
        log.merge_shards("numbers", format_shard_id(0), format_shard_id(1))
        while len(fast_reader.batches) < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
    assert numbers(fast_reader.rows()) == [4, 5]


def test_mirror_job_fails_on_expired_shard_and_resumes_if_loss_is_allowed(
    spark, log, tmp_path
):
    work_dir = Folder(spark, tmp_path / "work")
    load(log, build_plain_records(0, [1]) + build_plain_records(1, [22]))
    drain(MirrorJob(log.folder, work_dir).writer())
    log.publish_listing(log.listing().where(F.col("shard_id") == format_shard_id(0)))
    load(log, build_plain_records(0, [333]))
    with pytest.raises(
        StreamingQueryException,
        match=f"{format_shard_id(1)} of stream numbers has expired",
    ):
        drain(MirrorJob(log.folder, work_dir).writer())

    lenient_job = MirrorJob(log.folder, work_dir, failOnDataLoss=False)
    streams_df = log.listing().select("stream_name")
    assert lenient_job.stream_report(streams_df).collect() == [
        ("numbers", 2, 3, [format_shard_id(1)])
    ]
    drain(lenient_job.writer())
    assert lenient_job.stream_report(streams_df).collect() == [
        ("numbers", 3, 6, [format_shard_id(1)])
    ]


def test_ingest_and_fetch_jobs_report_run_metrics(spark, log, tmp_path):
    ingest_dir, fetch_dir = (
        Folder(spark, tmp_path / name) for name in ("landing", "fetching")
    )
    load(
        log,
        [*build_plain_records(0, [1]), (0, 2, wire.frame(("a", b"21"), ("b", b"22")))],
    )
    IngestJob(log.folder, ingest_dir).catch_up()
    log.merge_shards("numbers", format_shard_id(0), format_shard_id(1))
    load(log, build_plain_records(2, [3]))

    ingest_job = IngestJob(log.folder, ingest_dir, run_no=2)
    run_by_value = {
        int(row.data): row.run_no for row in ingest_job.catch_up().collect()
    }
    assert run_by_value == {1: 1, 21: 1, 22: 1, 3: 2}
    report = [row[2:] for row in sorted(ingest_job.shard_report().collect())]
    assert report == [
        (2, 3, *SHARD_END_POSITION),
        (0, 0, *SHARD_END_POSITION),
        (1, 1, AFTER, "3"),
    ]
    fetch_job = FetchJob(log.folder, fetch_dir, maxFetchRecordsPerShard=1).catch_up()
    assert [row[2:] for row in sorted(fetch_job.run_report().collect())] == [
        (1, 2, 2, 3),
        (1,) * 4,
    ]


def test_starting_position_filters_are_pushed_down(log, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    load(log, build_plain_records(0, [1]))
    df = BatchCollector(
        log, startingPosition=offset_text(SHARD_END="", TRIM_HORIZON="")
    ).source.read()
    pushed_filters = (
        df._jdf.queryExecution().executedPlan().toString().partition("PushedFilters")[2]
    )
    assert (
        f"Not(EqualTo(shard_id,{format_shard_id(0)}))" in pushed_filters
        and "GreaterThanOrEqual(approx" in pushed_filters
    )


def test_time_budget_determines_pages_per_batch(log):
    load(log, build_plain_records(0, range(12)))
    reader = BatchCollector(
        log, maxFetchTimeInMs=10**6, maxRecordPerRead=2, maxFetchRecordsPerShard=7
    )
    reader.drain()
    assert [int(row.data) for row in reader.rows()] == list(range(12))
    assert [len(rows) for rows in reader.batches.values()] == [2, 6, 4]


@pytest.mark.parametrize(
    ("pause", "took_millis", "pages"),
    [
        (False, 100, 10),
        (False, 500, 4),
        (False, 990, 3),
        (False, 9000, 1),
        (True, 100, 3),
    ],
)
def test_fetch_limits_respect_time_budget_record_cap_and_idle_time(
    pause, took_millis, pages
):
    options = {"maxFetchTimeInMs": 1000, "idleTimeBetweenReadsInMs": 300}
    limits = FetchLimits(Options({**options, "addIdleTimeBetweenReads": pause}))
    limits.adapt(2, took_millis)
    assert (limits.page_records, limits.pages) == (10_000, pages)

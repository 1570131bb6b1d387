"""Test the skew-handling operators against plain Python results on skewed data."""

from hashlib import md5
from itertools import accumulate
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from braidlog import schemas, settings
from braidlog.operators import commit_log, ordering, routing, unpacking
from braidlog.operators.copies import deduplicate_rows
from braidlog.operators.lookup import table_stats_agg, lookup_join
from braidlog.plans.fleet import Fleet
from braidlog.plans.jobs import JOBS
from braidlog.sources.folder import Folder
from braidlog.streaming.running import running
from tests.support.tables import (
    add_rows,
    assert_rows_equal,
    to_multiset,
    format_shard_id,
    run_named_statement,
)


@pytest.fixture
def skewed(spark, configure):
    """Return rows where two thirds share one key, with AQE disabled to prevent coalescing."""
    configure({"spark.sql.adaptive.enabled": "false"})
    key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 50)
    return (
        spark.range(30_000)
        .withColumn("key", key)
        .withColumn("value", F.hash("id") % 100)
    )


def get_largest_partition_share(df):
    sizes = to_multiset(df.select(F.spark_partition_id()))
    return max(sizes.values()) / sizes.total()


def test_running_aggregates_are_exact_and_distribute_hot_key(skewed, at_scale):
    value = F.col("value")
    result_df = ordering.with_running_aggregates(
        skewed,
        ["key"],
        ["id"],
        total=ordering.sum_before(value),
        most=ordering.max_before(value),
    )
    rows = sorted(result_df.withColumn("task", F.spark_partition_id()).collect())
    for key in {row.key for row in rows}:
        group = [row for row in rows if row.key == key]
        values = [row.value for row in group[:-1]]
        assert [row.total for row in group] == [0, *accumulate(values)]
        assert [row.most for row in group] == [None, *accumulate(values, max)]
    assert (
        max(sum(row.task == task for row in rows) for task in range(8)) < len(rows) / 4
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_above_broadcast_limit_matches_plain_join(
    spark, skewed, at_scale, how
):
    lookup_df = spark.range(60).select(
        (F.col("id") % 30).alias("key"), F.col("id").alias("label")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert to_multiset(joined_df) == to_multiset(
        skewed.join(lookup_df, "key", how).select(joined_df.columns)
    )
    assert how == "anti" or get_largest_partition_share(joined_df) < 0.3


def test_streaming_deduplication_drops_most_duplicates_before_state_store(
    spark, skewed, tmp_path
):
    folder = Folder(spark, tmp_path) / "rows"
    deduplicated_df = deduplicate_rows(
        folder.stream(folder.write(skewed).schema), ["key"]
    )
    with running(
        deduplicated_df.writeStream.format("noop").trigger(availableNow=True)
    ) as query:
        query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsUpdated == 50
        and state.customMetrics["numDroppedDuplicateRows"] < 3000
    )


def test_lookup_table_is_broadcast_only_within_size_limit(spark, skewed, configure):
    def uses_broadcast():
        joined_df = lookup_join(
            skewed, spark.range(100).toDF("key"), ["key"], spread_by=["id"]
        )
        return "_salt" not in joined_df._jdf.queryExecution().analyzed().toString()

    assert uses_broadcast()
    configure({settings.MAX_HASH_TABLE_BYTES: "799"})
    assert not uses_broadcast()


def test_precomputed_stats_skip_size_scan_only_for_small_tables(spark, configure):
    keys_df = spark.range(100).select(F.col("id").cast("string").alias("key"))
    unreadable_df = keys_df.where(F.raise_error(F.lit("was measured")).isNull())
    stats = keys_df.agg(
        table_stats_agg(keys_df, ["key"], F.length("key") == 1)
    ).first()[0]
    assert stats == (90, ["0", "9"])
    lookup_join(
        keys_df, unreadable_df, ["key"], spread_by=["key"], prune=True, extent=stats
    )
    configure({settings.MAX_HASH_TABLE_BYTES: "89"})
    with pytest.raises(SparkRuntimeException, match="was measured"):
        lookup_join(keys_df, unreadable_df, ["key"], spread_by=["key"], extent=stats)


@pytest.mark.parametrize("shards", [5, 200])
def test_routing_selects_latest_overlapping_shard(spark, any_scale, shards):
    rng = Random(shards)
    keys = [str(number) for number in range(500)]
    hashes = [int(md5(key.encode()).hexdigest(), 16) for key in keys]
    # Place range boundaries at, just below and just above the rows' hash keys.
    bounds = sorted(hash_key + delta for hash_key in hashes for delta in (-1, 0, 1))
    ranges = [
        (bounds[n], bounds[n + rng.randrange(20)])
        for n in rng.sample(range(1480), shards)
    ]
    listing_rows = [
        ("s", format_shard_id(n), None, None, *map(str, r), "0", None)
        for n, r in enumerate(ranges)
    ]
    input_df = spark.createDataFrame(
        [("s", key) for key in keys], ["stream_name", "partition_key"]
    )
    router = routing.ShardRouter(spark.createDataFrame(listing_rows, schemas.LISTING))
    routed_df = router.route(input_df, ["partition_key"])

    def get_latest_shard_id(hash_key):
        shard_ids = (
            format_shard_id(n)
            for n, (low, high) in enumerate(ranges)
            if low <= hash_key <= high
        )
        return max(shard_ids, default=None)

    expected = dict.fromkeys(zip(keys, map(get_latest_shard_id, hashes)), 1)
    assert to_multiset(routed_df, "partition_key", "shard_id") == expected


@pytest.mark.parametrize("task_links", [20, 2000])
@pytest.mark.parametrize("name", ["shard_ancestors", "shard_generations"])
def test_join_and_single_task_strategies_agree_on_deep_lineage(
    spark, tmp_path, configure, name, task_links
):
    rng = Random(7)
    shard_ids = [format_shard_id(shard_no) for shard_no in rng.sample(range(1000), 400)]

    def build_listing_row(stream, index):
        parents = [
            shard_ids[index - 2],
            rng.choice([None, shard_ids[index - rng.choice([4, 6])]]),
        ]
        return (
            stream,
            shard_ids[index],
            *parents,
            "0",
            "1",
            "0",
            rng.choice([None, *"12345"]),
        )

    rows = [build_listing_row("deep", n) for n in range(270)] + [
        build_listing_row("flat", n) for n in range(6)
    ]
    data_dir = add_rows(tmp_path, shard_listing=rows)
    configure({settings.MAX_SINGLE_TASK_EDGES: str(task_links)})
    assert_rows_equal(JOBS[name](spark, data_dir), run_named_statement(data_dir, name))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["deaggregate_records", "deaggregate_hash_range", "corrupt_aggregates"]
)
def test_frames_are_decoded_once_without_shuffle(spark, fleet_dir, name):
    plan = get_executed_plan(JOBS[name](spark, fleet_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange hash" not in plan


def test_user_record_count_matches_deaggregated_count(spark, odd_dir):
    records_df = Fleet(spark, odd_dir).records
    key_cols = [*schemas.SHARD, "sequence_number"]
    actual_df = records_df.withColumn(
        "count", unpacking.user_record_count("data")
    ).where("count > 0")
    expected_df = unpacking.unpack(records_df).groupBy(key_cols).count()
    assert to_multiset(actual_df, *key_cols, "count") == to_multiset(
        expected_df, *key_cols, "count"
    )


def test_with_next_attempt_scans_commit_log_once(spark, fleet_dir):
    commits_df = Fleet(spark, fleet_dir).commits
    end_positions_df = spark.createDataFrame(
        commits_df.take(3), commits_df.schema
    ).drop("attempt", "written_at")
    plan = get_executed_plan(commit_log.with_next_attempt(commits_df, end_positions_df))
    assert plan.count("FileScan") == plan.count("Exchange hash") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, fleet_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    backfill_plan = get_executed_plan(JOBS["read_from_timestamp"](spark, fleet_dir))
    assert "GreaterThanOrEqual(approximate_arrival_timestamp" in backfill_plan
    assert "data:binary" not in get_executed_plan(
        JOBS["shard_head_positions"](spark, fleet_dir)
    )

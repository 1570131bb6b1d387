"""Test the invariants and error bounds of jobs with nondeterministic or approximate results."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from braidlog.plans import capacity, ingest, relays, totals, writes
from tests.support.tables import (
    add_rows,
    timestamp_at,
    to_multiset,
    run_sql,
    format_shard_id,
    run_named_statement,
)

WRITTEN_COLUMNS = ["stream_name", "shard_id", "partition_key", "data"]


@pytest.fixture(params=["fleet_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_key(pairs: Counter) -> dict:
    groups = defaultdict(list)
    for key, value in pairs.elements():
        groups[key].append(value)
    return groups


def get_accepted_records(data_dir):
    rows = run_named_statement(data_dir, "outgoing_rows")
    return to_multiset(rows.filter(rows["reason"].is_null()), *WRITTEN_COLUMNS)


def assert_quantile(values, estimate, quantile, rank_error):
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - rank_error) * len(
        values
    )


def count_records_by_hour(data_dir):
    hour_expr = "date_trunc('hour', approximate_arrival_timestamp)"
    return to_multiset(
        run_sql(data_dir, f"SELECT stream_name, {hour_expr} FROM stream_records")
    )


def test_every_accepted_row_becomes_one_record(spark, data_dir):
    written = writes.sink_write_records(spark, data_dir).toArrow()
    assert to_multiset(written, *WRITTEN_COLUMNS) == get_accepted_records(data_dir)
    assert (
        max(to_multiset(written, "stream_name", "shard_id", "sequence_number").values())
        == 1
    )


def test_aggregated_rows_round_trip(spark, data_dir):
    read_back = writes.sink_write_aggregated(spark, data_dir).toArrow()
    assert to_multiset(read_back, *WRITTEN_COLUMNS) == get_accepted_records(data_dir)
    frames = group_by_key(to_multiset(read_back, "sequence_number", "sub_sequence"))
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in frames.values()
    )
    assert len(frames) < read_back.num_rows / 4


def test_relay_preserves_payloads_and_balances_shards(spark, fleet_dir):
    relayed = relays.stream_relay_random_keys(spark, fleet_dir).toArrow()
    assert to_multiset(relayed, "data") == to_multiset(
        run_named_statement(fleet_dir, "user_records"), "data"
    )
    assert to_multiset(relayed, "shard_id")[
        format_shard_id(0),
    ] / relayed.num_rows == pytest.approx(0.5, abs=0.05)


def test_smaller_time_budget_produces_more_and_smaller_batches(spark, fleet_dir):
    expected_counts = to_multiset(
        run_sql(fleet_dir, "SELECT stream_name, shard_id FROM stream_records")
    )

    def get_batch_sizes(**kwargs):
        shard_counts, batch_sizes = Counter(), Counter()
        for batch in ingest.stream_time_budget_fetch(
            spark, fleet_dir, **kwargs
        ).collect():
            shard_counts[batch.stream_name, batch.shard_id] += batch.records
            batch_sizes[batch.batch_no] += batch.records
        assert shard_counts == expected_counts
        return batch_sizes.values()

    large_sizes = get_batch_sizes(budget_millis=10**6)
    small_sizes = get_batch_sizes(budget_millis=100)
    assert len(large_sizes) == 1 < len(small_sizes) and max(small_sizes) < max(
        large_sizes
    )


def test_approx_distinct_keys_are_within_five_percent(spark, data_dir):
    keys_by_group = defaultdict(list)
    for row in run_named_statement(data_dir, "user_records").to_pylist():
        for day in row["approximate_arrival_timestamp"].date(), None:
            keys_by_group[row["stream_name"], day].append(row["partition_key"])
    for stream, day, record_count, estimate in capacity.approx_distinct_keys(
        spark, data_dir
    ).collect():
        keys = keys_by_group.pop((stream, day))
        assert (record_count, estimate) == (
            len(keys),
            pytest.approx(len(set(keys)), rel=0.05),
        )
    assert not keys_by_group


def test_payload_size_quantiles_are_within_rank_error(spark, data_dir):
    sql = "SELECT stream_name, octet_length(data) FROM stream_records"
    sizes_by_stream = group_by_key(to_multiset(run_sql(data_dir, sql)))
    for stream, record_count, *estimates, max_size in capacity.approx_payload_sizes(
        spark, data_dir
    ).collect():
        sizes = sizes_by_stream.pop(stream)
        assert (record_count, max_size) == (len(sizes), max(sizes)) and set(
            estimates
        ) <= set(sizes)
        for estimate, quantile in zip(estimates, [0.5, 0.95, 0.99]):
            assert_quantile(sizes, estimate, quantile, 0.005)
    assert not sizes_by_stream


def test_range_boundaries_split_traffic_into_eighths(spark, odd_dir, any_scale):
    hashes_by_stream = group_by_key(
        to_multiset(
            run_named_statement(odd_dir, "user_records"), "stream_name", "hash_hex"
        )
    )
    rows = capacity.approx_balanced_ranges(spark, odd_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (s, n) for s in sorted(hashes_by_stream) for n in range(1, 8)
    ]
    for stream, boundary_no, hash_key, user_record_count in rows:
        assert user_record_count == len(hashes_by_stream[stream])
        assert_quantile(
            hashes_by_stream[stream], f"{int(hash_key):032x}", boundary_no / 8, 0
        )


def test_heavy_hitters_are_detected_across_batches_with_bounded_state(spark, tmp_path):
    rng = Random(3)
    key_counts = Counter()
    work_dir = str(tmp_path / "work")
    for hot_key_counts in [
        {"early": 480, "edge": 100},
        {"edge": 130},
        {"late": 600, "edge": 120},
    ]:
        keys = list(Counter(hot_key_counts).elements())
        keys += [f"rare-{rng.randrange(300)}" for _ in range(3000 - len(keys))]
        key_counts.update(keys)
        add_rows(
            tmp_path,
            stream_records=[
                ("s", format_shard_id(0), "1", key, timestamp_at(), b"") for key in keys
            ],
        )
        rows = totals.stream_approx_heavy_keys(spark, str(tmp_path), work_dir).collect()
    assert {row.partition_key for row in rows} == {"early", "late"}
    for _, key, estimate, total in rows:
        assert (total, estimate) == (9000, pytest.approx(key_counts[key], abs=90))
    summaries = spark.read.parquet(f"{work_dir}/summary/*").collect()
    assert all(len(summary.counters) <= 100 for summary in summaries)


def test_forecast_beats_previous_day_and_zero_baselines_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    counts = count_records_by_hour(data_dir)
    squared_errors = Counter()
    for stream, hour, actual, predicted in to_multiset(
        capacity.traffic_forecast(spark, data_dir)
    ):
        assert actual == counts[stream, hour] and float(predicted) >= 0
        previous_day_count = counts[stream, hour - timedelta(days=1)]
        forecasts = {
            "model": float(predicted),
            "yesterday": previous_day_count,
            "zero": 0,
        }
        squared_errors.update(
            {name: (value - actual) ** 2 for name, value in forecasts.items()}
        )
    assert squared_errors["model"] < min(
        squared_errors["yesterday"], squared_errors["zero"]
    )


def test_forecast_does_not_leak_holdout_data(spark, tmp_path):
    def add_records_and_forecast(*timestamps):
        add_rows(
            tmp_path,
            stream_records=[
                ("s", format_shard_id(0), "1", "k", ts, b"") for ts in timestamps
            ],
        )
        forecast_df = capacity.traffic_forecast(spark, str(tmp_path))
        return to_multiset(forecast_df, "hour_start", "predicted_records")

    baseline = add_records_and_forecast(
        timestamp_at(hours=3), timestamp_at(days=5, hours=23)
    )
    assert (
        len(baseline) == 24
        and add_records_and_forecast(
            timestamp_at(days=6), timestamp_at(days=8), timestamp_at(seconds=-1)
        )
        == baseline
    )


def test_clusters_are_compact_converged_and_deterministic(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    counts = defaultdict(lambda: np.zeros(24))
    for (stream, hour), record_count in count_records_by_hour(data_dir).items():
        counts[stream][hour.hour] += record_count
    rows = sorted(capacity.stream_profile_clusters(spark, data_dir).collect())
    rerun_rows = sorted(capacity.stream_profile_clusters(spark, data_dir).collect())
    eligible_streams = [
        (stream, hourly.sum())
        for stream, hourly in counts.items()
        if hourly.sum() >= 50
    ]
    assert [row[:2] for row in rows] == sorted(eligible_streams)
    assert [row.cluster_no for row in rows] == [row.cluster_no for row in rerun_rows]

    profiles = np.array([counts[row.stream_name] / row.records for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    assert (assigned_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_cluster_count_does_not_exceed_distinct_profiles(spark, tmp_path):
    hours = {"a": 1, "b": 1, "c": 2}
    rows = [
        (name, format_shard_id(0), "1", "k", timestamp_at(hours=hour), b"")
        for name, hour in hours.items()
    ] * 50
    clusters_df = capacity.stream_profile_clusters(
        spark, add_rows(tmp_path, stream_records=rows)
    )
    a, b, c = sorted(clusters_df.collect())
    assert (
        a.cluster_no == b.cluster_no == 1 - c.cluster_no
        and a.distance == c.distance == 0
    )


def test_only_injected_anomalies_trigger_alerts(spark, tmp_path):
    rng = Random(5)
    anomalies = {30: "stall", 80: "flood", 130: "resend_storm"}
    rows = [
        (
            "s",
            format_shard_id(0),
            "1",
            "k",
            timestamp_at(hours=hour),
            b"%d %d" % (hour, n % 9 if hour == 130 else n),
        )
        for hour in range(168)
        for n in range({30: 0, 80: 400}.get(hour, 40 + hour % 24 + rng.randrange(9)))
    ]
    scores_df = capacity.traffic_anomaly_scores(
        spark, add_rows(tmp_path, stream_records=rows)
    )
    alerts = to_multiset(
        scores_df.where("verdict != 'normal'"), "hour_start", "verdict"
    )
    assert set(alerts) == {
        (timestamp_at(hours=hour), verdict) for hour, verdict in anomalies.items()
    }

"""Model each stream's daily seasonality for forecasting, clustering and anomaly detection.

Records are first aggregated to hourly counts per stream, so model size depends on the time range
rather than on traffic volume.
"""

import math
from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from braidlog.functions.clock import SECONDS_PER_HOUR, period_index, utc_hour
from braidlog.operators.columns import evaluate_once
from braidlog.schemas import ARRIVAL
from braidlog.sources.scratch import stage

_HOURS_PER_DAY = 24

# Candidate weights for a day relative to the next; one is selected by backtesting on all streams.
_DECAY_FACTORS = (1.0, 0.85, 0.7, 0.5, 0.25)
# Record count at which a stream's raw and smoothed hourly shares are weighted equally.
_SHAPE_PRIOR_RECORDS = 200

_KMEANS_NUM_INITS = 3
_PROFILES_PER_TASK = 100_000

_ANOMALY_THRESHOLD = 4.0
# Ratio of standard deviation to median absolute deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826


def forecast_day(records: DataFrame, day: datetime, training_days: int) -> DataFrame:
    """Return each stream's predicted and actual hourly record counts for ``day``.

    The forecast is a level times a seasonal profile, both fit on the preceding ``training_days``.
    The level is an exponentially weighted mean of daily totals. The profile is each hour's share
    of traffic, smoothed over adjacent hours, with stronger smoothing for low-volume streams.
    """
    day_start = int(day.timestamp()) // SECONDS_PER_HOUR
    first_hour = day_start - training_days * _HOURS_PER_DAY
    series = _count_by_slot(
        records,
        period_index(ARRIVAL, SECONDS_PER_HOUR) - first_hour,
        (training_days + 1) * _HOURS_PER_DAY,
    )
    counts_by_day = F.transform(
        _index_array(training_days),
        lambda day_index: F.slice(
            "counts", day_index * _HOURS_PER_DAY + 1, _HOURS_PER_DAY
        ),
    )
    hourly_totals = F.aggregate(
        counts_by_day,
        F.array_repeat(F.lit(0).cast("long"), _HOURS_PER_DAY),
        lambda acc, counts: F.zip_with(acc, counts, lambda a, b: a + b),
    )
    streams = series.select(
        "stream_name",
        F.transform(counts_by_day, _array_sum).alias("daily"),
        hourly_totals.alias("hourly"),
        F.slice("counts", -_HOURS_PER_DAY, _HOURS_PER_DAY).alias("actual"),
    ).withColumn("records", _array_sum(F.col("daily")))
    streams = stage(streams.where(F.col("records") > 0))

    hour = F.col("hour")
    total_count = F.col("records")
    prev_count, current_count, next_count = (
        F.col("hourly")[F.pmod(hour + offset, _HOURS_PER_DAY)] for offset in (-1, 0, 1)
    )
    raw_weight = total_count / (total_count + _SHAPE_PRIOR_RECORDS)
    share = (
        raw_weight * current_count
        + (1 - raw_weight) * (prev_count + current_count + next_count) / 3
    ) / total_count
    return (
        streams.withColumn(
            "level",
            _exponential_weighted_mean(
                F.col("daily"), F.lit(_select_best_decay(streams))
            ),
        )
        .select("*", F.posexplode("actual").alias("hour", "actual_records"))
        .select(
            "stream_name",
            F.timestamp_seconds(
                (hour.cast("long") + day_start) * SECONDS_PER_HOUR
            ).alias("hour_start"),
            "actual_records",
            (F.col("level") * share).alias("predicted_records"),
        )
    )


def cluster_profiles(
    records: DataFrame, num_clusters: int, min_records: int
) -> DataFrame:
    """Cluster streams by their hour-of-day traffic distribution using k-means."""
    profiles = stage(
        _count_by_slot(records, utc_hour(ARRIVAL), _HOURS_PER_DAY)
        .withColumn("records", _array_sum(F.col("counts")))
        .where(F.col("records") >= min_records)
        .withColumn(
            "profile", F.transform("counts", lambda count: count / F.col("records"))
        )
        .drop("counts")
    )
    assignments = _assign_clusters(profiles, num_clusters)
    centroid = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(_HOURS_PER_DAY))
    )
    centroids = assignments.groupBy("cluster_no").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "cluster_no").select(
        "stream_name", "records", "cluster_no", distance.alias("distance")
    )


def score_anomalies(records: DataFrame) -> DataFrame:
    """Compute hourly anomaly scores from each stream's first record to the end of the log.

    The baseline for an hour is the stream's median at that time of day, which is robust to
    outliers. ``volume_score`` and ``resend_score`` are robust z-scores scaled per stream, and
    ``verdict`` is ``stall``, ``flood``, ``resend_storm`` or ``normal``.
    """
    records = records.withColumn("hour", period_index(ARRIVAL, SECONDS_PER_HOUR))
    deduplicated_counts = (
        records.groupBy("stream_name", "partition_key", F.unhex(F.md5("data")))
        .agg(F.min("hour").alias("hour"))
        .groupBy("stream_name", "hour")
        .agg(F.count("*").alias("first_sends"))
    )
    hourly_counts = records.groupBy("stream_name", "hour").agg(
        F.count("*").alias("records")
    )
    hourly_counts = stage(
        hourly_counts.join(deduplicated_counts, ["stream_name", "hour"], "left")
    )
    hour_range = F.sequence(
        "first_hour", F.lit(hourly_counts.agg(F.max("hour")).first()[0]).cast("long")
    )
    hourly_stats = (
        hourly_counts.groupBy("stream_name")
        .agg(F.min("hour").alias("first_hour"))
        .select("stream_name", F.explode(hour_range).alias("hour"))
        .join(hourly_counts, ["stream_name", "hour"], "left")
        .fillna(0)
        .withColumn("resent_records", F.col("records") - F.col("first_sends"))
    )

    stream_window = Window.partitionBy("stream_name")
    hour_of_day_window = Window.partitionBy(
        "stream_name", F.pmod("hour", _HOURS_PER_DAY)
    )
    median_resend_rate = F.median(F.try_divide("resent_records", "records")).over(
        stream_window
    )
    hourly_stats = hourly_stats.withColumn(
        "expected_resends", median_resend_rate * F.col("records")
    )
    hourly_stats = hourly_stats.withColumn(
        "expected_records", F.median("records").over(hour_of_day_window)
    )

    def compute_z_score(observed_col: str, expected_col: str) -> Column:
        # The Anscombe transform gives Poisson counts unit variance; bursty streams exceed that.
        residual = 2 * (
            F.sqrt(F.col(observed_col) + 3 / 8) - F.sqrt(F.col(expected_col) + 3 / 8)
        )
        is_active_hour = F.col("records") + F.col("expected_records") > 0
        robust_stddev = _MAD_TO_STDDEV * F.median(
            F.when(is_active_hour, F.abs(residual))
        ).over(stream_window)
        return residual / F.greatest(robust_stddev, F.lit(1.0))

    volume_score = F.col("volume_score")
    resend_score = F.col("resend_score")
    verdict = (
        F.when(resend_score >= _ANOMALY_THRESHOLD, "resend_storm")
        .when(volume_score >= _ANOMALY_THRESHOLD, "flood")
        .when(volume_score <= -_ANOMALY_THRESHOLD, "stall")
        .otherwise("normal")
    )
    return hourly_stats.select(
        "stream_name",
        F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        "records",
        "expected_records",
        "resent_records",
        compute_z_score("records", "expected_records").alias("volume_score"),
        compute_z_score("resent_records", "expected_resends").alias("resend_score"),
    ).withColumn("verdict", verdict)


def _count_by_slot(records: DataFrame, slot: Column, num_slots: int) -> DataFrame:
    """Count each stream's records in slots 0 to ``num_slots - 1``, as a ``counts`` array."""
    record_slots = records.where(slot.between(0, num_slots - 1)).select(
        "stream_name", slot.alias("slot")
    )
    pivoted = (
        record_slots.groupBy("stream_name")
        .pivot("slot", list(range(num_slots)))
        .count()
    )
    counts = F.transform(F.array(*pivoted.columns[1:]), F.zeroifnull)
    return evaluate_once(pivoted, "counts", counts).select("stream_name", "counts")


def _exponential_weighted_mean(daily_totals: Column, decay: Column) -> Column:
    weighted_sum = F.aggregate(daily_totals, F.lit(0.0), lambda acc, x: acc * decay + x)
    return weighted_sum / F.aggregate(
        daily_totals, F.lit(0.0), lambda acc, _: acc * decay + 1
    )


def _select_best_decay(streams: DataFrame) -> float:
    """Return the decay factor with the lowest one-day-ahead squared error on the training data."""
    prior_totals = F.slice("daily", 1, F.col("day_no"))
    best = (
        streams.select("daily", F.posexplode("daily").alias("day_no", "actual"))
        .where(F.col("day_no") > 0)
        .withColumn("decay", F.explode(F.lit(list(_DECAY_FACTORS))))
        .groupBy("decay")
        .agg(
            F.sum(
                F.pow(
                    _exponential_weighted_mean(prior_totals, F.col("decay"))
                    - F.col("actual"),
                    2,
                )
            ).alias("error")
        )
        .orderBy("error", F.desc("decay"))
        .first()
    )
    return best.decay if best else _DECAY_FACTORS[0]


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    points = profiles.groupBy("profile").agg(F.count("*").alias("weight"))
    distinct_count = points.count()
    if distinct_count <= num_clusters:
        distinct_profiles = F.sort_array(points.agg(F.collect_list("profile")).scalar())
        return profiles.withColumn(
            "cluster_no",
            F.array_position(distinct_profiles, F.col("profile")).cast("int") - 1,
        )

    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    features = array_to_vector(F.col("profile"))
    points = (
        points.repartition(math.ceil(distinct_count / _PROFILES_PER_TASK), "profile")
        .sortWithinPartitions("profile")
        .withColumn("features", features)
    )
    kmeans = KMeans(k=num_clusters, weightCol="weight", maxIter=500, tol=1e-6)
    models = [kmeans.setSeed(seed).fit(points) for seed in range(_KMEANS_NUM_INITS)]
    best_model = max(models, key=_score_model).setPredictionCol("cluster_no")
    return best_model.transform(profiles.withColumn("features", features))


def _score_model(model: KMeansModel) -> tuple[int, float]:
    return (
        sum(size > 0 for size in model.summary.clusterSizes),
        -model.summary.trainingCost,
    )


def _index_array(length: int) -> Column:
    return F.sequence(F.lit(0), F.lit(length - 1))


def _array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + x)

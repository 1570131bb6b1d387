"""From user records to frames, with built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog.functions import frames
from braidlog.functions.numbers import floor_div
from braidlog.operators.columns import evaluate_once
from braidlog.operators.ordering import (
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from braidlog.operators.routing import MAX_DATA_BYTES
from braidlog.schemas import SHARD

# Tags, lengths and the key index add at most this much to a row's key and data.
_ROW_OVERHEAD_BYTES = 20
_HALF_FRAME_BYTES = (MAX_DATA_BYTES - frames.ENVELOPE_BYTES) // 2
# Every row counts as at least this large, which keeps a frame to about 500 rows.
_MIN_ROW_BYTES = 1024


def pack_by_count(rows: DataFrame, order: str, frame_rows: int) -> DataFrame:
    """Pack each shard's rows, taken by the column ``order``, ``frame_rows`` at a time."""
    placed = with_row_number(rows, SHARD, [order], "place")
    numbered = placed.withColumn("frame_no", floor_div(F.col("place") - 1, frame_rows))
    return _with_frame_body(_collect_frame_rows(numbered, order)).select(
        *SHARD,
        "frame_no",
        F.size("rows").alias("sub_records"),
        F.col("keys")[0].alias("partition_key"),
        frames.build_frame("body").alias("data"),
    )


def pack_by_size(rows: DataFrame, order: str) -> DataFrame:
    """Pack each shard's rows, taken by the column ``order``, into records that can be stored.

    A frame takes the rows that start within one stretch of half the size limit, so none has to
    wait for the one before it. A row over half the limit is the last to start in its stretch and
    is stored alone. Each record has the ``order`` and key of its first row.
    """
    size = F.octet_length("partition_key") + F.length("data") + _ROW_OVERHEAD_BYTES
    start = sum_before(F.greatest(size, F.lit(_MIN_ROW_BYTES)))
    frame_no = 2 * floor_div(F.col("start"), _HALF_FRAME_BYTES) + (
        size > _HALF_FRAME_BYTES
    ).cast("int")
    numbered = with_running_aggregates(rows, SHARD, [order], start=start).withColumn(
        "frame_no", frame_no
    )
    first = F.col("rows")[0]
    needs_no_frame = (F.size("rows") == 1) & ~frames.is_frame(first["data"])
    return _with_frame_body(_collect_frame_rows(numbered, order)).select(
        *SHARD,
        first[order].alias(order),
        first["partition_key"].alias("partition_key"),
        F.when(needs_no_frame, first["data"])
        .otherwise(frames.build_frame("body"))
        .alias("data"),
    )


def _collect_frame_rows(rows: DataFrame, order: str) -> DataFrame:
    members = F.sort_array(F.collect_list(F.struct(order, "partition_key", "data")))
    return rows.groupBy(*SHARD, "frame_no").agg(members.alias("rows"))


def _with_frame_body(groups: DataFrame) -> DataFrame:
    groups = evaluate_once(groups, "keys", F.array_distinct("rows.partition_key"))
    return evaluate_once(
        groups, "body", frames.build_body(F.col("keys"), F.col("rows"))
    )

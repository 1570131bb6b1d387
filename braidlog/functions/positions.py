"""Shard positions and the predicates that filter records by position.

A position consists of the columns ``iterator_type`` and ``iterator_position``. All six types reduce
to two lower bounds, one on the sequence number and one on the arrival time. The bounds are computed
once per position, so each record needs only two simple comparisons.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from braidlog.functions.numbers import to_sort_key, sort_key_after, sort_key_to_digits
from braidlog.functions.payloads import ascii_upper

TRIM_HORIZON = "TRIM_HORIZON"
LATEST = "LATEST"
AT_TIMESTAMP = "AT_TIMESTAMP"
AT_SEQUENCE_NUMBER = "AT_SEQUENCE_NUMBER"
AFTER_SEQUENCE_NUMBER = "AFTER_SEQUENCE_NUMBER"
SHARD_END = "SHARD_END"

TYPES_WITH_VALUE = (AT_TIMESTAMP, AT_SEQUENCE_NUMBER, AFTER_SEQUENCE_NUMBER)
TYPES_WITHOUT_VALUE = (TRIM_HORIZON, LATEST, SHARD_END)

_MIN_TIMESTAMP_MILLIS = -(2**63)


def build_position(iterator_type: str, digits: Column | None = None) -> Column:
    """Build a position struct; omit ``digits`` for iterator types that take no value."""
    return F.struct(
        F.lit(iterator_type).alias("iterator_type"),
        (F.lit("") if digits is None else digits).alias("iterator_position"),
    )


def normalize_position(iterator_type: Column, raw_value: Column) -> Column:
    """Normalize a user-supplied position; ``iterator_position`` is null if it is invalid."""
    is_normalized = iterator_type.isin(*TYPES_WITH_VALUE, *TYPES_WITHOUT_VALUE)
    normalized_type = F.when(is_normalized, iterator_type).otherwise(
        ascii_upper(iterator_type)
    )
    digits = F.when(
        normalized_type.isin(*TYPES_WITH_VALUE) & raw_value.rlike(r"\A[0-9]+\z"),
        raw_value,
    ).when(normalized_type.isin(*TYPES_WITHOUT_VALUE) & raw_value.isNotNull(), "")
    return F.struct(
        normalized_type.alias("iterator_type"), digits.alias("iterator_position")
    )


def row_position() -> Column:
    """Return the row's position columns as a struct."""
    return F.struct("iterator_type", "iterator_position")


def is_active() -> Column:
    """Check whether the row's position has not yet reached ``SHARD_END``."""
    return F.col("iterator_type") != SHARD_END


def position_bounds() -> dict[str, Column]:
    """Return lower bounds ``from_key`` and ``from_millis``; one is null if no record can match."""
    iterator_type = F.col("iterator_type")
    digits = F.col("iterator_position")
    return {
        "from_key": F.when(iterator_type == AT_SEQUENCE_NUMBER, to_sort_key(digits))
        .when(iterator_type == AFTER_SEQUENCE_NUMBER, sort_key_after(digits))
        .when(iterator_type.isin(TRIM_HORIZON, AT_TIMESTAMP), ""),
        "from_millis": F.when(
            iterator_type == AT_TIMESTAMP, digits.try_cast("long")
        ).otherwise(_MIN_TIMESTAMP_MILLIS),
    }


def is_within_bounds(sort_key_col: str, arrival_col: str) -> Column:
    """Check a record's sort key and arrival time against the row's :func:`position_bounds`."""
    in_bounds = (F.col(sort_key_col) >= F.col("from_key")) & (
        F.unix_millis(arrival_col) >= F.col("from_millis")
    )
    return F.coalesce(in_bounds, F.lit(False))


def end_position(is_drained: Column, last_key: Column) -> Column:
    """Return the shard position after a fetch that started at the row's position.

    A drained shard moves to ``SHARD_END``. Otherwise the position advances past ``last_key``, the
    sort key of the last fetched record, or is unchanged if that is null.
    """
    return (
        F.when(is_drained, build_position(SHARD_END))
        .when(
            last_key.isNotNull(),
            build_position(AFTER_SEQUENCE_NUMBER, sort_key_to_digits(last_key)),
        )
        .otherwise(row_position())
    )

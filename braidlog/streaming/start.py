"""Starting positions for shards that a source has not read yet."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog import settings
from braidlog.errors import OptionError
from braidlog.functions.positions import (
    AT_TIMESTAMP,
    LATEST,
    SHARD_END,
    TRIM_HORIZON,
    build_position,
    row_position,
)
from braidlog.operators import fetch, starts
from braidlog.operators.columns import with_position
from braidlog.operators.offsets import with_parsed_offset
from braidlog.schemas import ARRIVAL


@dataclass(frozen=True)
class StartingPosition:
    """A source's starting position, resolved once when the source is first created.

    Shards listed in ``offset_text`` start at the specified position. All others start at their
    oldest record if ``is_oldest`` is set, otherwise at the arrival time ``latest_millis``.
    """

    is_oldest: bool
    latest_millis: int
    offset_text: str | None = None
    first_batch_no: int = 0

    def with_position(self, df: DataFrame) -> DataFrame:
        """Add the starting position of each row's shard."""
        latest = build_position(AT_TIMESTAMP, F.lit(str(self.latest_millis)))
        default = build_position(TRIM_HORIZON) if self.is_oldest else latest
        if self.offset_text is None:
            return with_position(df, default)
        explicit = F.when(F.col("iterator_type") == LATEST, latest).otherwise(
            row_position()
        )
        positions = _parse_offset(df.sparkSession, self.offset_text).select(
            F.inline("offset.positions")
        )
        positions = positions.select("shard_id", explicit.alias("named"))
        # The length of the offset JSON is an upper bound on the size of the positions table.
        can_broadcast = len(self.offset_text) <= settings.max_hash_table_bytes(
            df.sparkSession
        )
        positions = positions.hint("broadcast" if can_broadcast else "merge")
        df = df.join(positions, "shard_id", "left")
        return with_position(df, F.coalesce("named", default)).drop("named")

    def may_admit(self) -> Column:
        """Return a conservative pre-filter for :meth:`admitted` that supports Parquet pushdown.

        It ignores sequence numbers because their order differs from Parquet's string ordering.
        """
        if self.is_oldest:
            return F.lit(True)
        is_recent = F.col(ARRIVAL) >= F.timestamp_millis(F.lit(self.latest_millis))
        if self.offset_text is None:
            return is_recent
        offsets = json.loads(self.offset_text)
        offsets.pop("metadata")
        ended = [
            shard
            for shard in offsets
            if offsets[shard]["iteratorType"].upper() == SHARD_END
        ]
        return ~F.col("shard_id").isin(ended) & (
            F.col("shard_id").isin(list(offsets)) | is_recent
        )

    def admitted(self, records: DataFrame) -> DataFrame:
        """Filter out records that precede their shard's starting position."""
        records = records.where(self.may_admit())
        if self.offset_text is None:
            return records
        return fetch.filter_by_row_position(self.with_position(records)).select(
            records.columns
        )


def parse_starting_position(
    spark: SparkSession, option: str | None, latest_millis: int
) -> StartingPosition:
    """Parse the ``startingPosition`` option, defaulting to "latest"."""
    text = (
        starts.LATEST_KEYWORD
        if option is None
        else option.strip(starts.TRIM_CHARACTERS)
    )
    if text.isascii() and text.upper() in (
        starts.LATEST_KEYWORD,
        *starts.EARLIEST_KEYWORDS,
    ):
        return StartingPosition(text.upper() != starts.LATEST_KEYWORD, latest_millis)
    if _parse_offset(spark, text).isEmpty():
        raise OptionError(f"The start option {text!r} {starts.INVALID_START_MESSAGE}")
    return StartingPosition(False, latest_millis, text)


def _parse_offset(spark: SparkSession, text: str) -> DataFrame:
    return with_parsed_offset(spark.range(1, numPartitions=1), F.lit(text)).where(
        F.isnotnull("offset")
    )

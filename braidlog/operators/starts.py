"""Starting positions: where a consumer starts reading a shard for which it has no checkpoint."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from braidlog.functions.payloads import ascii_upper
from braidlog.functions.positions import (
    AT_TIMESTAMP,
    TRIM_HORIZON,
    build_position,
    row_position,
)
from braidlog.operators import findings
from braidlog.operators.columns import with_position
from braidlog.operators.lookup import lookup_join
from braidlog.operators.offsets import with_parsed_offset
from braidlog.schemas import CONSUMER_SHARD

# Keywords accepted as a starting position, and the characters trimmed before parsing.
LATEST_KEYWORD = "LATEST"
EARLIEST_KEYWORDS = ("TRIM_HORIZON", "EARLIEST")
TRIM_CHARACTERS = "".join(map(chr, range(0x21)))

INVALID_START_MESSAGE = (
    "is neither latest, trim_horizon, earliest nor a valid offset text"
)


def with_parsed_start(consumers: DataFrame) -> DataFrame:
    """Parse each consumer's ``starting_position`` and add the result as columns.

    ``start_kind`` is latest, oldest or map, or null if the option is invalid. ``start_map`` holds
    a map's per-shard positions, and ``start_default`` applies to all other shards. Latest resolves
    to ``started_at``, so shards discovered later start from the same timestamp.
    """
    trimmed = F.btrim("starting_position", F.lit(TRIM_CHARACTERS))
    keyword = F.coalesce(ascii_upper(trimmed), F.lit(LATEST_KEYWORD))
    is_earliest = keyword.isin(*EARLIEST_KEYWORDS)
    latest_position = build_position(
        AT_TIMESTAMP, F.unix_millis("started_at").cast("string")
    )
    start_columns = {
        "start_kind": F.when(keyword == LATEST_KEYWORD, "latest")
        .when(is_earliest, "oldest")
        .when(F.col("offset").isNotNull(), "map"),
        "start_map": F.col("offset.positions"),
        "start_default": F.when(is_earliest, build_position(TRIM_HORIZON)).otherwise(
            latest_position
        ),
    }
    return (
        with_parsed_offset(consumers, trimmed).withColumns(start_columns).drop("offset")
    )


def has_invalid_start() -> Column:
    """Return whether :func:`with_parsed_start` failed to parse the starting position."""
    return F.col("start_kind").isNull()


def report_invalid_starts(consumers: DataFrame) -> DataFrame:
    """Return an error finding for each consumer with an invalid starting position."""
    message = F.format_string(
        f"its start option '%s' {INVALID_START_MESSAGE}", "starting_position"
    )
    return findings.build_findings(
        consumers.where(has_invalid_start()), "bad_start", message
    )


def with_initial_position(
    df: DataFrame,
    consumers: DataFrame,
    spread_by: str = "shard_id",
    extent: Row | None = None,
) -> DataFrame:
    """Join each shard or record to its stream's consumers and add their initial shard position.

    ``consumers`` comes from :func:`with_parsed_start`; invalid starting positions are excluded.
    ``from_map`` indicates whether the shard is in the consumer's position map.
    Pass a precomputed ``extent`` of the consumers to avoid measuring them again.
    """
    consumers = consumers.where(~has_invalid_start())
    defaults = consumers.select("consumer_id", "stream_name", "start_default")
    overrides = consumers.select("consumer_id", F.inline("start_map")).select(
        *CONSUMER_SHARD, row_position().alias("start_mapped")
    )
    df = lookup_join(
        df, defaults, ["stream_name"], spread_by=[spread_by], extent=extent
    )
    df = lookup_join(
        df, overrides, CONSUMER_SHARD, "left", spread_by=[spread_by], extent=extent
    )
    return (
        with_position(df, F.coalesce("start_mapped", "start_default"))
        .withColumn("from_map", F.col("start_mapped").isNotNull())
        .drop("start_mapped", "start_default")
    )

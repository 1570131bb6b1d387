"""Parse and serialize offset JSON, which holds a consumer's position in each shard of its stream.

{"metadata": {"batchId": "4", "streamName": "orders"},
 "shardId-000000000002": {"iteratorPosition": "1741000000000", "iteratorType": "AT_TIMESTAMP"}}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog.functions.payloads import parse_integer
from braidlog.functions.positions import SHARD_END, normalize_position
from braidlog.functions.strict_json import parse_json_nested_map
from braidlog.operators.columns import evaluate_once
from braidlog.schemas import CONSUMER_BATCH, POSITION

_METADATA_KEY = "metadata"


def with_parsed_offset(df: DataFrame, offset_json: Column) -> DataFrame:
    """Add an ``offset`` struct of ``stream_name``, ``batch_no`` and ``positions`` sorted by shard id.

    It is null unless the whole JSON document is valid, since a position recovered from corrupt JSON
    could skip records. A document with duplicate shard ids is ambiguous and also invalid.
    """
    sections = F.col("_sections")
    shards = F.filter(
        F.map_entries(sections), lambda entry: entry["key"] != _METADATA_KEY
    )
    parsed = F.struct(
        sections[_METADATA_KEY]["streamName"].alias("stream_name"),
        parse_integer(sections[_METADATA_KEY]["batchId"], "long").alias("batch_no"),
        F.sort_array(F.transform(shards, _shard_position)).alias("positions"),
    )
    offset = F.col("offset")
    is_valid = (
        offset["stream_name"].isNotNull()
        & offset["batch_no"].isNotNull()
        & F.forall(
            offset["positions"], lambda shard: shard["iterator_position"].isNotNull()
        )
        & (F.size(F.array_distinct(F.map_keys(sections))) == F.size(sections))
    )
    df = evaluate_once(
        evaluate_once(df, "_sections", parse_json_nested_map(offset_json)),
        "offset",
        parsed,
    )
    return df.withColumn("offset", F.when(is_valid, offset)).drop("_sections")


def active_positions(offset: Column) -> Column:
    """Return the offset's positions that have not reached ``SHARD_END``."""
    return F.filter(
        offset["positions"], lambda shard: shard["iterator_type"] != SHARD_END
    )


def parse_start_positions(offset_log: DataFrame) -> DataFrame:
    """Explode offsets to one row per batch and shard; an offset with no shards yields a null row."""
    passthrough_cols = [name for name in offset_log.columns if name != "offset_json"]
    return with_parsed_offset(offset_log, F.col("offset_json")).select(
        *passthrough_cols,
        F.col("offset").isNotNull().alias("is_valid"),
        "offset.stream_name",
        F.col("offset.batch_no").alias("offset_batch_no"),
        F.inline_outer("offset.positions"),
    )


def serialize_offsets(positions: DataFrame) -> DataFrame:
    """Build one ``offset_json`` per consumer and batch, with sorted keys and no whitespace."""

    def build_section(name: Column, **fields: Column) -> Column:
        return F.struct(
            name, F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
        )

    shards = F.transform(
        F.sort_array(
            F.collect_list(F.struct("shard_id", "iterator_position", "iterator_type"))
        ),
        lambda shard: build_section(
            shard["shard_id"],
            iteratorPosition=shard["iterator_position"],
            iteratorType=shard["iterator_type"],
        ),
    )
    metadata = build_section(
        F.lit(_METADATA_KEY),
        batchId=F.col("batch_no").cast("string"),
        streamName=F.col("stream_name"),
    )
    sections = F.map_concat(
        F.map_from_entries(F.array(metadata)), F.map_from_entries(shards)
    )
    grouped = positions.groupBy(*CONSUMER_BATCH, "stream_name")
    return grouped.agg(F.to_json(sections).alias("offset_json")).drop("stream_name")


def _shard_position(entry: Column) -> Column:
    position = normalize_position(
        entry["value"]["iteratorType"], entry["value"]["iteratorPosition"]
    )
    return F.struct(
        entry["key"].alias("shard_id"), *(position[c].alias(c) for c in POSITION)
    )

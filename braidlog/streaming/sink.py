"""Log sink: validates rows, routes them to shards, assigns sequence numbers and appends them."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType, StringType

from braidlog import schemas
from braidlog.errors import OptionError, RefusedRowsError
from braidlog.operators import calls, packing
from braidlog.operators.routing import ShardRouter, is_accepted
from braidlog.schemas import ARRIVAL, SHARD
from braidlog.sources.folder import Folder
from braidlog.sources.log import REJECTED_PARTITION, LogHead, Log
from braidlog.sources.scratch import stage, staging_scope
from braidlog.sources.tables import skip_batch
from braidlog.streaming.options import Options

_CALLS = "calls"
# Maximum write attempts per batch when a concurrent writer commits the same segment first.
_MAX_ATTEMPTS = 10


class Sink:
    """Writes rows with the columns ``partitionKey`` and ``data`` to the streams of a log.

    Pass options as a mapping, as keyword arguments or both; see the README for the full list.
    A batch becomes visible to readers once all its records are written. The same commit records
    the query's last batch number, so a replayed batch is skipped even after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, Any] | None = None,
        **kwargs: Any,
    ):
        options = Options({**(options or {}), **kwargs})
        self._stream_column = options.text("streamNameColumn")
        self._stream = None if self._stream_column else options.required("streamName")
        self._log = Log(spark, options.required("path"))
        self._pack = options.flag("aggregationEnabled", False)
        self._strict = options.flag("failOnRefusedRows", True)
        self._writer_id = options.text("writerId")
        self._routers: dict[int, ShardRouter] = {}
        options.warn_of_unread()
        if not self._log.has_listing():
            raise OptionError(
                f"There are no streams at {self._log.folder}; create them first"
            )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream`` in any output mode, failing fast on an invalid schema."""
        self._project(stream)
        return stream.writeStream.foreachBatch(self.write)

    def write(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append one batch, skipping it if this writer has already committed ``batch_no``."""
        df = self._project(df)
        batches = {} if batch_no is None else {self._writer(): batch_no}
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            head = self._log.head()
            if any(
                n <= head.last_batches.get(writer_id, -1)
                for writer_id, n in batches.items()
            ):
                return skip_batch(df)
            try:
                return self._append(df, head, batches)
            except FileExistsError:
                if not attempts_left:
                    raise

    def _append(
        self, df: DataFrame, previous_head: LogHead, batches: dict[str, int]
    ) -> None:
        router = self._router(previous_head.listing_segment)
        with staging_scope(), self._log.next_segment(previous_head) as (segment, head):
            df = df.withColumn("row_no", F.monotonically_increasing_id())
            # Row numbers can change on a task retry, so materialize them before any shuffle.
            validated = router.check(stage(df) if router.shuffles else df, ["row_no"])
            if self._pack:
                validated = _pack_accepted_rows(stage(validated))
            _store(validated, self._log.new_numbers(head, F.col("row_no")), segment)
            if self._strict and (segment / REJECTED_PARTITION).exists():
                raise RefusedRowsError(
                    _describe_rejections(segment / REJECTED_PARTITION)
                )
            head.last_batches.update(batches)

    def _router(self, listing_segment: int) -> ShardRouter:
        if listing_segment not in self._routers:
            listing = self._log.listing(listing_segment)
            if self._stream:
                listing = listing.where(F.col("stream_name") == self._stream)
            self._routers = {listing_segment: ShardRouter(listing)}
        return self._routers[listing_segment]

    def _project(self, df: DataFrame) -> DataFrame:
        stream = (
            F.lit(self._stream)
            if self._stream
            else _require_column(df, self._stream_column)
        )
        key = _require_column(df, "partitionKey")
        data = _require_column(df, "data")
        return df.select(
            stream.cast("string").alias("stream_name"),
            F.make_valid_utf8(key.cast("string")).alias("partition_key"),
            data.cast("binary").alias("data"),
        )

    def _writer(self) -> str:
        # The query ID and its batch numbering are both stable for the lifetime of the checkpoint.
        query_id = self._log.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not (self._writer_id or query_id):
            raise OptionError(
                "Numbered batches outside a streaming query need the option writerId"
            )
        return f"{self._writer_id or query_id} to {self._stream or self._stream_column}"


def write_calls(log: Log, df: DataFrame, strict: bool) -> DataFrame:
    """Write the recorded sink calls of any number of writers, and return each call's outcome.

    Equivalent to running each writer's calls sequentially, but all calls are resolved with one
    window and written as one segment. Later runs recover writer state from its outcomes table.
    """
    with staging_scope(), log.next_segment(log.head()) as (segment, head):
        validated = ShardRouter(log.listing(head.listing_segment)).check(df, ["row_id"])
        history = log.table(_CALLS, calls.OUTCOME_SCHEMA)
        outcomes = (segment / _CALLS).write(
            calls.resolve_call_outcomes(validated, history, strict)
        )
        # Offset by 2^63 to make the row IDs non-negative while preserving their order.
        row_no = F.col("row_id").cast("decimal(20,0)") - F.lit(-(2**63))
        _store(
            calls.get_rows_to_write(validated, outcomes),
            log.new_numbers(head, row_no),
            segment,
        )
    return (segment / _CALLS).read(calls.OUTCOME_SCHEMA)


def _require_column(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        raise OptionError(
            f"The sink needs a column {name}, but got only {', '.join(df.columns)}"
        )
    dtype = df.schema[name].dataType
    if not isinstance(dtype, StringType | BinaryType):
        raise OptionError(
            f"The column {name} must be string or binary, not {dtype.simpleString()}"
        )
    return df[name]


def _pack_accepted_rows(validated: DataFrame) -> DataFrame:
    frames = packing.pack_by_size(validated.where(is_accepted()), "row_no")
    return validated.where(~is_accepted()).unionByName(frames, allowMissingColumns=True)


def _store(validated: DataFrame, sequence_number: Column, segment: Folder) -> None:
    """Write accepted and rejected rows in one pass, sorted to allow data skipping by stream."""
    df = validated.select(
        F.when(is_accepted(), "records").otherwise("refused").alias("part"),
        *SHARD,
        sequence_number.alias("sequence_number"),
        "partition_key",
        F.current_timestamp().alias(ARRIVAL),
        "data",
        "reason",
    )
    df = df.sortWithinPartitions("part", *SHARD, "sequence_number")
    df.write.mode("append").partitionBy("part").parquet(segment.path)


def _describe_rejections(folder: Folder) -> str:
    reasons = folder.read(schemas.REJECTED_ROWS).groupBy("reason").count().collect()
    counts = ", ".join(f"{reason}: {count}" for reason, count in sorted(reasons))
    return f"The batch was not written, because rows were refused ({counts})"

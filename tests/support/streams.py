"""Helpers for writing integers to a log and reading them back in micro-batches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from braidlog import Log, Sink, Source, schemas
from braidlog.streaming.running import drain
from tests.support.tables import timestamp_at, format_shard_id


def create_sink_rows(spark: SparkSession, values: Iterable[int]) -> DataFrame:
    """Create sink input that uses each value as both partition key and payload."""
    data_col = F.explode(F.lit([str(value) for value in values])).alias("data")
    return (
        spark.range(1, numPartitions=1)
        .select(data_col)
        .withColumn("partitionKey", F.col("data"))
    )


def put_records(log: Log, values: Iterable[int], **options) -> None:
    sink = Sink(log.spark, {"path": log.folder, "streamName": "numbers", **options})
    sink.write(create_sink_rows(log.spark, values))


def load(log: Log, records: Iterable[tuple[int, int, bytes]]) -> None:
    """Load (shard number, sequence number, data) records; arrival time advances one second per sequence number."""
    rows = [
        (
            "numbers",
            format_shard_id(shard_no),
            str(seq_no),
            "key",
            timestamp_at(seconds=seq_no),
            data,
        )
        for shard_no, seq_no, data in records
    ]
    log.load(log.spark.createDataFrame(rows, schemas.RECORDS).coalesce(1))


def numbers(rows: Iterable[Row]) -> list[int]:
    return sorted(int(row.data) for row in rows)


class BatchCollector:
    """Run a streaming query on the ``numbers`` stream and collect the rows of each micro-batch."""

    def __init__(self, log: Log, **options):
        defaults = {
            "path": log.folder,
            "streamName": "numbers",
            "startingPosition": "trim_horizon",
            "checkpointLocation": f"{log.folder}-checkpoint",
            "includeShard": True,
        }
        self.source = Source(log.spark, defaults | options)
        self.batches: dict[int, list[Row]] = {}

    def keep(self, batch_df: DataFrame, batch_no: int) -> None:
        self.batches[batch_no] = batch_df.collect()

    def drain(self) -> list[int]:
        drain(self.source.for_each_batch(self.keep))
        return numbers(self.rows())

    def rows(self) -> list[Row]:
        return [row for batch in self.batches.values() for row in batch]

    def positions(self, batch_no: int | None = None) -> dict[int, tuple[str, str]]:
        position_rows = self.source.positions(batch_no).collect()
        return {
            int(row.shard_id[-12:]): (row.iterator_type, row.iterator_position)
            for row in position_rows
        }

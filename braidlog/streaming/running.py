"""Helpers that run streaming queries until all available data is processed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from braidlog import settings
from braidlog.sources.folder import Folder
from braidlog.sources.scratch import staging_scope
from braidlog.sources.tables import BatchTable, KeyedTable

BatchHandler = Callable[[DataFrame, int], None]

# State grows with key cardinality, so keep it on disk rather than on the executor heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def get_checkpoint_folder(work_dir: Folder) -> Folder:
    """Return the checkpoint folder for a job's query."""
    return work_dir / "checkpoint"


@contextmanager
def running(writer: DataStreamWriter) -> Iterator[StreamingQuery]:
    """Start and yield the query, then stop it on exit."""
    query = writer.start()
    try:
        yield query
    finally:
        query.stop()


def drain(writer: DataStreamWriter) -> None:
    """Run micro-batches until a trigger finds no new data."""
    with running(writer) as query:
        query.processAllAvailable()


def catch_up(writer: DataStreamWriter, work_dir: Folder) -> None:
    """Process all data available since the checkpoint in ``work_dir``, then stop."""
    writer = writer.option("checkpointLocation", get_checkpoint_folder(work_dir).path)
    with _state_defaults(work_dir.spark), running(
        writer.trigger(availableNow=True)
    ) as query:
        query.awaitTermination()


def run_foreach_batch(
    stream: DataFrame, handler: BatchHandler, work_dir: Folder
) -> None:
    """Pass each available batch to ``handler``, which must tolerate a replay of the last batch."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with staging_scope():
            handler(batch_df, batch_no)

    catch_up(stream.writeStream.foreachBatch(process_batch), work_dir)


def append_rows(
    stream: DataFrame, work_dir: Folder, name: str, *partition_by: str
) -> DataFrame:
    """Append all available rows to a table exactly once, and return the table."""
    table = work_dir / name
    writer = stream.writeStream.format("parquet").option("path", table.path)
    catch_up(writer.partitionBy(*partition_by), work_dir)
    return table.read(stream.schema)


def upsert_rows(
    stream: DataFrame, work_dir: Folder, name: str, key: list[str]
) -> DataFrame:
    """Upsert the updated rows of each available batch into a table, and return the table."""
    table = KeyedTable(work_dir / name, stream.schema, key)
    catch_up(
        stream.writeStream.outputMode("update").foreachBatch(table.merge), work_dir
    )
    return table.read()


def overwrite_rows(stream: DataFrame, work_dir: Folder, name: str) -> DataFrame:
    """Write the complete result after each available batch, and return the latest result."""
    table = BatchTable(work_dir / name, stream.schema)
    catch_up(
        stream.writeStream.outputMode("complete").foreachBatch(table.replace), work_dir
    )
    return table.read()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for settings that the user has not configured."""
    # Each partition commits a state store per batch, and the first run fixes the partition count.
    cores = spark.sparkContext.defaultParallelism
    min_partitions = (
        1 if settings.is_local(spark) else settings.shuffle_partitions(spark)
    )
    conf = {"spark.sql.shuffle.partitions": str(max(cores, min_partitions))}
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) in (
        None,
        _ROCKSDB_STATE_CONFIG[_STATE_STORE_PROVIDER_KEY],
    ):
        conf |= _ROCKSDB_STATE_CONFIG
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""Read checkpoint files stored in the layout of :mod:`braidlog.operators.checkpoint_folders`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog import settings
from braidlog.functions.payloads import decode_utf8
from braidlog.operators.checkpoint_folders import (
    COMMITS_DIR,
    OFFSETS_DIR,
    SHARD_COMMITS_DIR,
    restore_logs,
)
from braidlog.sources.folder import Folder

_LOG_DIRS = (OFFSETS_DIR, COMMITS_DIR, SHARD_COMMITS_DIR)
_PATH_PATTERN = rf"/([^/]+)/((?:{'|'.join(_LOG_DIRS)})/[0-9]+(?:/[^/]+)?)\z"


def read_logs(
    folder: Folder, consumer_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the offset log and commit log for the last committed batch in checkpoint ``folder``.

    If ``consumer_id`` is omitted, ``folder`` holds one checkpoint per consumer, named by consumer
    ID. Shard commit files for other batches are neither listed nor opened.
    """
    checkpoints = (
        [folder / str(n) for n in folder.numbers()] if consumer_id is None else [folder]
    )
    paths = [
        path.path
        for checkpoint in checkpoints
        for path in _get_last_committed_paths(checkpoint)
        if path.exists()
    ]
    if paths:
        # Coalesce because the files are tiny and Spark would launch a task for every few dozen.
        raw_df = folder.spark.read.format("binaryFile").load(paths)
        raw_df = raw_df.coalesce(settings.shuffle_partitions(folder.spark))
    else:
        raw_df = folder.spark.createDataFrame([], "path string, content binary")
    consumer_id_col = (
        F.regexp_extract("path", _PATH_PATTERN, 1)
        if consumer_id is None
        else F.lit(consumer_id)
    )
    files_df = raw_df.select(
        consumer_id_col.cast("long").alias("consumer_id"),
        F.regexp_extract("path", _PATH_PATTERN, 2).alias("path"),
        decode_utf8(F.col("content")).alias("content"),
    )
    return restore_logs(files_df)


def _get_last_committed_paths(folder: Folder) -> list[Folder]:
    return [
        folder / log_dir / str(batch_no)
        for batch_no in (folder / COMMITS_DIR).numbers()[-1:]
        for log_dir in _LOG_DIRS
    ]

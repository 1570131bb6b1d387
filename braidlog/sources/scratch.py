"""Intermediate tables in the cluster's shared checkpoint folder.

A staged table truncates lineage, survives executor loss, and allows column pruning in later
passes.
"""

import tempfile
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from braidlog import settings
from braidlog.errors import OptionError
from braidlog.sources.folder import Folder, TempFolder

_METRICS_TIMEOUT_SECONDS = 5.0

_staging_scope: ContextVar[list[TempFolder] | None] = ContextVar(
    "staged_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local mode has a default."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not settings.is_local(spark):
            raise OptionError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="braidlog-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> Folder:
    """Return the folder for a job's tables and checkpoints: ``work_dir`` or a new shared folder."""
    path = work_dir or TempFolder(get_shared_folder(spark), "job").path
    return Folder(spark, path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a :func:`staged_folder` and read it back."""
    with staged_folder(df.sparkSession) as folder:
        return folder.write(df)


def stage_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Like :func:`stage`, but also return aggregate metrics observed during the write."""
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    staged_df = stage(df.observe(observation, *metric_cols))
    return staged_df, (
        Row(**observation.get)
        if _reports(observation)
        else staged_df.agg(*metric_cols).first()
    )


def _reports(observation: Observation) -> bool:
    """Wait for the observed metrics and return whether they arrived before the timeout.

    Metrics are delivered as a listener event, which a busy session may drop.
    """
    future = observation._jo.future()
    deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.002)
    return future.isCompleted()


@contextmanager
def staged_folder(spark: SparkSession) -> Iterator[TempFolder]:
    """Yield a new staging folder on shared storage.

    It is deleted when the enclosing :func:`staging_scope` exits, or otherwise at application exit.
    """
    folder = TempFolder(get_shared_folder(spark), "staged")
    scope = _staging_scope.get()
    try:
        yield folder
    finally:
        if scope is None:
            folder.discard_at_exit()
        else:
            scope.append(folder)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so that micro-batches do not leak them."""
    staged_folders: list[TempFolder] = []
    token = _staging_scope.set(staged_folders)
    try:
        yield
    finally:
        _staging_scope.reset(token)
        for folder in staged_folders:
            folder.discard()

"""Small DataFrame helpers shared by all operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def isolate_columns(df: DataFrame, *names: str) -> DataFrame:
    """Expose only the named columns to an operator, nesting the full row with :func:`nest_row`."""
    return nest_row(df, **{name: F.col(name) for name in names})


def unnest_row(df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the given columns, replacing any with the same name."""
    result_columns = {**{name: F.col(name) for name in names}, **columns}
    original_columns = [
        (
            result_columns.pop(name.lower()).alias(name.lower())
            if name.lower() in result_columns
            else F.col("row").getField(name).alias(name)
        )
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *original_columns,
        *(column.alias(name) for name, column in result_columns.items())
    )


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic bucket from 0 to ``num_buckets`` - 1."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model with its class definitions, so executors do not need to import them."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return cloudpickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each job in this context as soon as the job finishes.

    Intended for jobs that materialize their output: their shuffle files are never read again, but
    Spark would otherwise keep them until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)

"""Join a large DataFrame to a lookup table of stream, shard or call metadata.

A lookup table is usually tiny, but it grows with the fleet, and a single key can match a third of
all rows. Its size is measured first: a small table is broadcast to avoid a shuffle, while a large
one uses a shuffle join in which each skewed key is salted across as many tasks as it needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from braidlog import settings
from braidlog.sources.scratch import stage

_FIELD_BYTES = 8
_PROFILE_FRACTION = 0.02


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    where: Column | None = None,
    like: DataFrame | None = None,
    prune: bool = False,
    extent: Row | None = None,
) -> DataFrame:
    """Run a skew-aware ``df.join(lookup_df, on, how)`` for an inner, left, semi or anti join.

    ``spread_by`` names the columns hashed into the salt; their values must vary within a join key.
    ``where`` is an additional join condition. If ``df`` is streaming or expensive to compute, pass
    a DataFrame with the same key skew as ``like`` to sample it instead.

    ``prune`` is for inner or semi joins on string keys stored in the source of ``df``. It pushes
    the lookup table's key range down to the scan, which can then skip files and row groups.

    ``extent`` is the :func:`table_stats_agg` result for the lookup table or a superset of it. If
    its size is within the broadcast threshold, the stats are not recomputed.
    """
    on, spark = list(on), lookup_df.sparkSession
    prune_cols = on if prune else []
    if extent is None or extent.size > settings.max_broadcast_bytes(spark):
        extent = _collect_table_stats(lookup_df, prune_cols)
    for name in prune_cols:
        if all(extent[name]):
            df = df.where(F.col(name).between(*extent[name]))
    if extent.size <= settings.max_broadcast_bytes(spark):
        return _join_lookup(df, F.broadcast(lookup_df), on, where, how)

    skewed_keys = F.broadcast(_find_skewed_keys(df if like is None else like, on))
    num_salts = F.coalesce("_salts", F.lit(1))
    df = df.join(skewed_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    lookup_df = lookup_df.join(skewed_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if extent.size <= settings.max_hash_table_bytes(
        spark
    ) * settings.shuffle_partitions(spark):
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid a sort.
        lookup_df = lookup_df.hint("shuffle_hash")
    return _join_lookup(df, lookup_df.drop("_salts"), [*on, "_salt"], where, how).drop(
        "_salt", "_salts"
    )


def can_broadcast(df: DataFrame) -> bool:
    """Check whether :func:`lookup_join` would broadcast this table."""
    return _collect_table_stats(df, []).size <= settings.max_broadcast_bytes(
        df.sparkSession
    )


def table_stats_agg(
    df: DataFrame, key_cols: Sequence[str] = (), where: Column | None = None
) -> Column:
    """Build an aggregate for the table's uncompressed ``size`` and each key column's min and max.

    If ``where`` is given, only matching rows are included.
    """

    def apply_filter(value: Column) -> Column:
        return value if where is None else F.when(where, value)

    def min_max_agg(key: str) -> Column:
        value = apply_filter(F.col(key))
        return F.array(F.min(value), F.max(value)).alias(key)

    row_bytes = sum(
        map(_variable_width_bytes, df.schema), F.lit(_FIELD_BYTES * len(df.columns))
    )
    size = F.coalesce(F.sum(apply_filter(row_bytes)), F.lit(0))
    return F.struct(size.alias("size"), *map(min_max_agg, key_cols))


def _collect_table_stats(df: DataFrame, key_cols: list[str]) -> Row:
    return df.agg(table_stats_agg(df, key_cols)).first()[0]


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: list[str], where: Column | None, how: str
) -> DataFrame:
    if where is None:
        return df.join(lookup_df, on, how)
    key_aliases = {name: f"_table_{name}" for name in on}
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in key_aliases.items()
    ]
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    )
    return joined.drop(*key_aliases.values())


def _variable_width_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return 0


def _find_skewed_keys(df: DataFrame, on: list[str]) -> DataFrame:
    """Find keys with over a quarter of a task's share of rows, hence at most four per task."""
    num_buckets = 4 * settings.shuffle_partitions(df.sparkSession)
    counts = df.select(on).sample(_PROFILE_FRACTION, seed=0).groupBy(on).count()
    key_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    return stage(
        counts.select(*on, F.ceil(key_fraction * num_buckets).alias("_salts")).where(
            "_salts > 1"
        )
    )

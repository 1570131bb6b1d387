"""Helpers for writing small fleet datasets to Parquet and comparing results against DuckDB."""

import math
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from braidlog.plans.fleet import SCHEMAS
from braidlog.plans.statements import SqlStatementRegistry

STATEMENTS = SqlStatementRegistry()
BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def format_shard_id(shard_no: int) -> str:
    return f"shardId-{shard_no:012d}"


def timestamp_at(**delta_kwargs: float) -> datetime:
    return BASE_TIME + timedelta(**delta_kwargs)


def millis(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)


def add_rows(data_dir: Path | str, **tables: list[tuple]) -> str:
    """Append the given rows to each named table as one new Parquet file."""
    for name, rows in tables.items():
        columns = [column.split() for column in SCHEMAS[name].split(",")]
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / f"part-{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def run_named_statement(data_dir: str, name: str) -> pa.Table:
    """Run a registered SQL statement against the tables in ``data_dir``."""
    return run_sql(data_dir, STATEMENTS[name])


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset, with timestamps in UTC and floats rounded to nine significant digits."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return Counter(zip(*column_values))


def assert_rows_equal(actual: DataFrame, expected: pa.Table) -> None:
    assert actual.columns == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float):
        # The offset keeps short decimal fractions away from rounding boundaries.
        return f"{value + math.pi * 1e-7:.9g}"
    return tuple(value) if isinstance(value, list) else value

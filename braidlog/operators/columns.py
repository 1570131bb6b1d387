"""Helpers for adding and updating columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog.schemas import POSITION


def evaluate_once(frame: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and projections do not recompute it.

    Predicate pushdown inlines the expressions a filter references, which would parse a payload
    once per reference. Spark does not push anything through the output of a generator.
    """
    return frame.withColumn(name, F.explode(F.array(expr)))


def with_position(frame: DataFrame, position: Column) -> DataFrame:
    """Set ``iterator_type`` and ``iterator_position`` from a position struct."""
    return frame.withColumns({name: position[name] for name in POSITION})

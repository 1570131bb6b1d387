"""Determine which sink calls to write so that writes are idempotent.

A *call* submits the rows of one micro-batch. Engines retry calls after a failure, so a call is
written only if its batch number exceeds that of every batch its writer has already written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog.operators.lookup import lookup_join
from braidlog.operators.ordering import max_before, with_running_aggregates
from braidlog.operators.routing import is_accepted
from braidlog.sources.scratch import stage

CALL_KEY = ["writer_id", "call_no"]

OUTCOME_SCHEMA = """
    writer_id bigint, call_no bigint, batch_no bigint, outcome string,
    handed_rows bigint, written_rows bigint, first_refused_row_id bigint"""


def resolve_call_outcomes(
    validated_rows: DataFrame, previous_outcomes: DataFrame, strict: bool
) -> DataFrame:
    """Classify each call as written, skipped or, if ``strict``, failed due to a rejected row.

    ``validated_rows`` includes each row's ``reason``; ``previous_outcomes`` covers past calls.
    """
    rejected_row_id = F.when(F.lit(strict) & ~is_accepted(), F.col("row_id"))
    calls = validated_rows.groupBy(CALL_KEY).agg(
        F.max("batch_no").alias("batch_no"),
        F.count("*").alias("handed_rows"),
        F.min(rejected_row_id).alias("refused"),
    )
    high_water_marks = (
        _written(previous_outcomes)
        .groupBy("writer_id")
        .agg(F.max("batch_no").alias("stored"))
    )
    # A valid call is either written or does not exceed a written batch, so the running max over
    # valid calls gives the highest written batch without resolving outcomes sequentially.
    is_valid = F.isnull("refused")
    batch_no = F.col("batch_no")
    calls = with_running_aggregates(
        stage(calls.join(high_water_marks, "writer_id", "left")),
        ["writer_id"],
        ["call_no"],
        highest=max_before(F.when(is_valid, batch_no)),
    )
    is_skipped = batch_no <= F.greatest("highest", "stored")
    outcome = (
        F.when(is_skipped, "skipped").when(is_valid, "written").otherwise("failed")
    )
    return calls.select(
        *CALL_KEY,
        "batch_no",
        outcome.alias("outcome"),
        "handed_rows",
        F.when(outcome == "written", F.col("handed_rows"))
        .otherwise(0)
        .alias("written_rows"),
        F.when(outcome == "failed", F.col("refused")).alias("first_refused_row_id"),
    )


def get_rows_to_write(validated_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the rows of calls whose outcome is ``written``."""
    return lookup_join(
        validated_rows,
        _written(outcomes).select(CALL_KEY),
        CALL_KEY,
        "semi",
        spread_by=["row_id"],
    )


def _written(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "written")

"""Shard loss detection for streaming queries."""

import logging

from pyspark.sql import Column, DataFrame

from braidlog import schemas
from braidlog.operators import reconcile
from braidlog.sources.log import LOST_SHARDS_DIR, LOST_SHARDS_SCHEMA, Log

_MAX_REPORTED_SHARDS = 10


def monitor_shard_loss(
    log: Log, shard_filter: Column, fail_on_data_loss: bool
) -> DataFrame:
    """Return an empty stream that fails or warns when a shard matching ``shard_filter`` is lost.

    The check runs in the query's own micro-batches, so it works with any sink, and a batch that
    fails it commits nothing. Warnings go to the executor logs. This stream must come last in a
    union so that Spark detects a loss no later than the records written after it.
    """
    logger_name = __name__

    def report_lost_shards(batches):
        for batch in batches:
            examples = ". ".join(
                sorted(batch.column(0).to_pylist())[:_MAX_REPORTED_SHARDS]
            )
            message = f"Shards lost: {len(batch)}. {examples}"
            if fail_on_data_loss:
                raise RuntimeError(message)
            logging.getLogger(logger_name).warning(message)
        yield from ()

    lost_shards_df = (
        log.folder.in_all(LOST_SHARDS_DIR)
        .stream(LOST_SHARDS_SCHEMA)
        .where(shard_filter)
    )
    return lost_shards_df.select(
        reconcile.loss_message(fail_on_data_loss).alias("message")
    ).mapInArrow(report_lost_shards, schemas.RECORDS)

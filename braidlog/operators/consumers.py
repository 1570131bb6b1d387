"""Consumer state derived from the offset log, commit log and shard listing."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from braidlog.operators import commit_log, fetch, reconcile, starts
from braidlog.operators.lookup import table_stats_agg
from braidlog.sources.scratch import stage, stage_with_metrics


@dataclass
class ConsumerTables:
    """Input tables shared by most jobs. The logs are read once and reused across derived tables."""

    options: DataFrame
    offset_log: DataFrame
    commits: DataFrame
    listing: DataFrame

    @property
    def entries(self) -> DataFrame:
        """Checkpoint entries with ``is_listed`` and the consumer's stream, data loss policy and fetch limit."""
        return self._last_batches().where(~commit_log.is_missing_commits())

    @property
    def checkpoint(self) -> DataFrame:
        """The same rows as :attr:`entries`, materialized for reuse."""
        return self._stored.where(~commit_log.is_missing_commits())

    @property
    def broken(self) -> DataFrame:
        """Consumers whose latest finished batch has no commit log entries."""
        return self._stored.where(commit_log.is_missing_commits())

    @property
    def started(self) -> DataFrame:
        """All consumers with their parsed start option and ``next_batch_no``."""
        return self._started_with_extent[0]

    @property
    def sound(self) -> DataFrame:
        """Consumers in :attr:`started` with a valid start option and no missing commits."""
        return self.started.where(~starts.has_invalid_start() & ~F.col("is_broken"))

    @property
    def runnable(self) -> DataFrame:
        """Consumers in :attr:`sound` that are not stopped by a lost shard."""
        return self.sound.where(~F.col("is_stopped"))

    def next_positions(self, consumers: DataFrame) -> DataFrame:
        """Return the next batch's start position in each listed shard for a subset of :attr:`started`."""
        _, table_stats = self._started_with_extent
        initial_positions = starts.with_initial_position(
            self.listing, consumers, extent=table_stats
        )
        return reconcile.next_positions(initial_positions, self.checkpoint)

    def faults(self, allow_loss: bool = False) -> list[DataFrame]:
        """Return findings for invalid start options, missing commits and lost shards."""
        return [
            starts.report_invalid_starts(self.started),
            commit_log.missing_commits(self._stored),
            reconcile.report_lost_shards(
                self.checkpoint, not allow_loss and reconcile.fails_on_loss()
            ),
        ]

    @cached_property
    def _started_with_extent(self) -> tuple[DataFrame, Row]:
        states = self._stored.groupBy("consumer_id").agg(
            (F.max("batch_no") + 1).alias("next_batch_no"),
            F.bool_or(commit_log.is_missing_commits()).alias("is_broken"),
            F.bool_or(reconcile.is_lost() & reconcile.fails_on_loss()).alias(
                "is_stopped"
            ),
        )
        initial_state = {"next_batch_no": 0, "is_broken": False, "is_stopped": False}
        consumers = starts.with_parsed_start(self.options).join(
            states, "consumer_id", "left"
        )
        consumers, metrics = stage_with_metrics(
            consumers.fillna(initial_state), extent=table_stats_agg(consumers)
        )
        return consumers, metrics.extent

    @cached_property
    def _stored(self) -> DataFrame:
        return stage(self._last_batches())

    def _last_batches(self) -> DataFrame:
        fetch_limit = fetch.consumer_fetch_limit().alias("cap")
        options = self.options.select(
            "consumer_id", "stream_name", "fail_on_data_loss", fetch_limit
        )
        entries = commit_log.get_checkpoints(self.offset_log, self.commits).join(
            options, "consumer_id"
        )
        return reconcile.with_is_listed(entries, self.listing)

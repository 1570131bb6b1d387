"""Micro-batch delivery with per-shard ordering, fetch limits and position tracking.

Spark's file source discovers new files. Each micro-batch first assigns their records to pages,
scanning only the key columns, and then delivers the pages that are due. Records that fit in the
batch are delivered directly. Only the overflow is sorted into pages and stored in the checkpoint,
so a backlog is read a fixed number of times, regardless of how many batches it spans.

Positions stay in DataFrames throughout; only counts and file names are collected to the driver.
"""

import threading
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog import schemas
from braidlog.operators import fetch, paging, reconcile
from braidlog.operators.lookup import table_stats_agg
from braidlog.sources.folder import Folder
from braidlog.sources.log import LISTING_DIR, Log
from braidlog.sources.scratch import stage, staging_scope
from braidlog.streaming.pace import FetchLimits
from braidlog.streaming.progress import (
    BACKLOG,
    MORE,
    PAGES,
    STARTS,
    UNLISTED,
    BatchPlan,
    ProgressStore,
)
from braidlog.streaming.running import BatchHandler
from braidlog.streaming.start import StartingPosition

# Maximum time a batch blocks until a changed listing is due for refresh; longer waits use a timer.
_WAIT_TIMEOUT_SECONDS = 1.0


@dataclass
class BatchDispatcher:
    """Batches new records from the selected ``streams`` of a log and passes them to ``handler``."""

    log: Log
    streams: Column
    start: StartingPosition
    pace: FetchLimits
    progress: ProgressStore
    fail_on_data_loss: bool
    avoid_empty_batches: bool
    handler: BatchHandler
    _listing_due: float = field(default_factory=time.monotonic)
    _reminder: threading.Timer | None = None

    def arrivals(self) -> DataFrame:
        """Stream record file paths. A new listing or a remaining backlog also triggers a batch."""
        last_batch = self.progress.batch(self.progress.last_finished())
        if last_batch.next_listing != self.log.head().listing_segment:
            self.progress.call_for_batch()
        files_df = self.log.record_folder().file_stream(
            ignoreMissingFiles=not self.fail_on_data_loss
        )
        for trigger_glob in self.log.folder.in_all(
            LISTING_DIR
        ), self.progress.folder.in_all(MORE):
            files_df = files_df.union(trigger_glob.file_stream().where(F.lit(False)))
        return files_df

    def run_batch(self, files_df: DataFrame, batch_no: int) -> None:
        """Plan and deliver a batch, reusing the plan from an earlier attempt if one exists."""
        start_time = time.monotonic()
        prev_batch = self.progress.batch(batch_no - 1)
        self.progress.tidy_up(prev_batch)
        incoming_df = (
            self.log.record_folder()
            .read_files(
                schemas.RECORDS,
                sorted(path for (path,) in files_df.collect()),
                ignoreMissingFiles=not self.fail_on_data_loss,
            )
            .where(self.streams)
        )
        with staging_scope():
            if not self.progress.is_planned(batch_no):
                self._plan(incoming_df, prev_batch)
            batch = self.progress.batch(batch_no)
            if self._deliver(incoming_df, batch):
                num_pages = batch.end_page - batch.first_page
                self.pace.adapt(num_pages, 1000 * (time.monotonic() - start_time))

    def _plan(self, incoming_df: DataFrame, prev_batch: BatchPlan) -> None:
        first_page = prev_batch.end_page
        batch = BatchPlan(
            number=prev_batch.number + 1,
            first_page=first_page,
            end_page=first_page + self.pace.pages,
            last_page=prev_batch.last_page,
            plan=prev_batch.plan,
            backlogs=[
                n
                for n in prev_batch.backlogs
                if self.progress.batch(n).last_page >= first_page
            ],
            unlisted=list(prev_batch.unlisted),
            listing=prev_batch.next_listing,
            next_listing=self._next_listing(prev_batch.next_listing),
        )
        if listing_changed := batch.listing != prev_batch.listing:
            batch.released, batch.unlisted = batch.unlisted, []
        if listing_changed and prev_batch.plan is not None:
            last_pages_df = paging.get_last_pages(self.progress.pages(prev_batch))
            reconcile.check_data_loss(
                last_pages_df, self._listing(batch), self.fail_on_data_loss
            )
        with self.progress.planning(batch) as folder:
            if listing_changed or incoming_df.inputFiles():
                self._take_in(incoming_df, batch, folder)
            has_pending_work = (
                batch.last_page >= batch.end_page or batch.next_listing != batch.listing
            )
            if has_pending_work or not self.avoid_empty_batches:
                (folder / MORE / "signal").touch()

    def _next_listing(self, current_segment: int | None) -> int | None:
        """Return the latest listing segment if a refresh is due, otherwise ``current_segment``."""
        latest_segment = self.log.head().listing_segment
        wait_seconds = self._listing_due - time.monotonic()
        if wait_seconds <= 0 or (
            latest_segment != current_segment and wait_seconds <= _WAIT_TIMEOUT_SECONDS
        ):
            time.sleep(max(wait_seconds, 0))
            self._listing_due = time.monotonic() + self.pace.listing_millis / 1000
            return latest_segment
        if latest_segment != current_segment and not (
            self._reminder and self._reminder.is_alive()
        ):
            self._reminder = threading.Timer(wait_seconds, self.progress.call_for_batch)
            self._reminder.daemon = True
            self._reminder.start()
        return current_segment

    def _take_in(
        self, incoming_df: DataFrame, batch: BatchPlan, folder: Folder
    ) -> None:
        """Assign new records to pages and store those deferred to a later batch."""
        prev_pages_df = self.progress.pages(batch)
        listing_df = (
            None
            if batch.listing is None
            else self.start.with_position(self._listing(batch))
        )
        start_positions_df = paging.get_next_start_positions(
            prev_pages_df, listing_df, batch.first_page
        )
        if batch.plan is not None or listing_df is not None:
            start_positions_df = (folder / STARTS).write(start_positions_df)

        unread_df = self._unread(incoming_df, batch, start_positions_df)
        start_time = time.monotonic()
        counts_df = stage(
            paging.count_new_records(unread_df, start_positions_df, batch.first_page)
        )
        min_pages = self.pace.least_pages(1000 * (time.monotonic() - start_time))
        counts_df = paging.with_page_size(counts_df, self.pace.page_records, min_pages)
        has_page = F.isnotnull("page")
        has_overflow = paging.has_overflow(batch.first_page)
        (
            last_page,
            batch.direct_records,
            overflow_record_count,
            overflow_stats,
            has_unlisted,
        ) = counts_df.agg(
            F.coalesce(F.max("last_page"), F.lit(-1)),
            F.zeroifnull(
                F.sum(F.when(F.col("page") < batch.end_page, F.col("new_records")))
            ),
            F.sum(F.when(has_overflow, F.col("new_records"))),
            table_stats_agg(counts_df, schemas.SHARD, has_overflow),
            F.bool_or(~has_page),
        ).first()

        if has_unlisted:
            unread_df.where(~has_page).drop("page").write.parquet(
                (folder / UNLISTED).path
            )
            batch.unlisted.append(batch.number)
        backlog_df = None
        if overflow_record_count:
            overflow_shards_df = counts_df.where(has_overflow)
            backlog_df = paging.build_backlog(
                unread_df,
                overflow_shards_df,
                overflow_stats,
                overflow_record_count,
                batch.end_page,
            )
            backlog_df = (folder / BACKLOG).write(backlog_df, partition_by="page")
            batch.backlogs.append(batch.number)

        pending_pages_df = prev_pages_df.where(F.col("page") >= batch.first_page)
        new_pages_df = paging.build_new_pages(counts_df.where(has_page), backlog_df)
        new_pages_df.unionByName(pending_pages_df).write.parquet((folder / PAGES).path)
        batch.plan, batch.last_page = batch.number, max(batch.last_page, last_page)

    def _deliver(self, incoming_df: DataFrame, batch: BatchPlan) -> bool:
        """Call the handler and return True, or return False if an empty batch is skipped."""
        batch_df = self.progress.due_backlog(batch)
        if self.avoid_empty_batches and not (
            batch.direct_records or batch_df.inputFiles()
        ):
            return False
        if batch.direct_records:
            direct_df = self._unread(incoming_df, batch, self.progress.starts(batch))
            direct_df = direct_df.where(F.col("page") < batch.end_page).drop("page")
            if batch.number in batch.backlogs:
                direct_df = paging.filter_up_to_bounds(
                    direct_df, self.progress.direct_ends(batch)
                )
            batch_df = direct_df.unionByName(batch_df)
        self.handler(fetch.sort_within_shards(batch_df), batch.number)
        return True

    def _unread(
        self, incoming_df: DataFrame, batch: BatchPlan, start_positions_df: DataFrame
    ) -> DataFrame:
        if batch.released:
            incoming_df = incoming_df.unionByName(self.progress.released(batch))
        if self.log.is_plain_table():
            # Files arrive in any order, so a record behind a position is late, not a duplicate.
            start_positions_df = self.start.with_position(start_positions_df)
        default_page = batch.first_page if batch.listing is None else None
        candidates_df = self.start.with_position(
            incoming_df.where(self.start.may_admit())
        )
        return paging.filter_unread_records(
            candidates_df, start_positions_df, default_page
        )

    def _listing(self, batch: BatchPlan) -> DataFrame:
        return self.log.listing(batch.listing).where(self.streams)

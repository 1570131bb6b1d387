"""Per-shard checkpoint state: one folder per batch, written before the batch is delivered."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from braidlog import schemas, settings
from braidlog.errors import DataLossError
from braidlog.operators import paging
from braidlog.schemas import POSITION, SHARD
from braidlog.sources.folder import Folder, TempFolder, read_parquet

# Tables that a batch folder can contain.
STARTS = "starts"
PAGES = "pages"
BACKLOG = "backlog"
UNLISTED = "unlisted"
# A new file in this subfolder triggers another micro-batch.
MORE = "more"


@dataclass
class BatchPlan:
    """The delivery plan for a micro-batch. List fields refer to stored tables by batch number."""

    number: int = -1
    first_page: int = 0
    end_page: int = 0
    # The highest page planned so far, and the batch that stored the active pages table.
    last_page: int = -1
    plan: int | None = None
    # Number of new records in the shards that deliver some directly, bypassing the backlog.
    direct_records: int = 0
    backlogs: list[int] = field(default_factory=list)
    # Buffered records of shards not yet in any listing, and those that this batch re-evaluates.
    unlisted: list[int] = field(default_factory=list)
    released: list[int] = field(default_factory=list)
    # A shard listing takes effect one batch after it is seen. By then Spark has discovered all
    # records written before it, so a closed shard cannot be marked as finished too early.
    listing: int | None = None
    next_listing: int | None = None


class ProgressStore:
    """Stores a query's batch plans in ``folder``; Spark records commits in ``checkpoint``."""

    def __init__(self, checkpoint: Folder, folder: Folder, first_listing: int | None):
        self.checkpoint = checkpoint
        self.folder = folder
        self._first_listing = first_listing
        self._own: dict[int, TempFolder] = {}

    def last_finished(self) -> int:
        return max((self.checkpoint / "commits").numbers(), default=-1)

    def is_planned(self, batch_no: int) -> bool:
        return (self.folder / batch_no).exists()

    def batch(self, batch_no: int) -> BatchPlan:
        """Load a batch plan, or return the initial state for batch -1."""
        if batch_no < 0:
            return BatchPlan(next_listing=self._first_listing)
        if not self.is_planned(batch_no):
            raise DataLossError(
                f"The positions of batch {batch_no} are gone from {self.folder}"
            )
        return BatchPlan(**(self.folder / batch_no).read_note("batch"))

    @contextmanager
    def planning(self, batch: BatchPlan) -> Iterator[Folder]:
        """Yield a staging folder for the batch's tables, and persist them with the plan on exit."""
        with (self.folder / batch.number).draft() as staging:
            yield staging
            staging.write_note("batch", asdict(batch))
        self._own[batch.number] = staging

    def pages(self, batch: BatchPlan) -> DataFrame:
        """Read the active pages table for a batch."""
        return self._read(
            PAGES, paging.PAGES_SCHEMA, [] if batch.plan is None else [batch.plan]
        )

    def positions(self, batch: BatchPlan) -> DataFrame:
        """Return each shard's position and count of delivered ``records`` after the batch."""
        delivered_pages = self.pages(batch).where(F.col("page") < batch.end_page)
        return paging.get_last_pages(delivered_pages).select(
            *SHARD, "records", *POSITION
        )

    def starts(self, batch: BatchPlan) -> DataFrame:
        """Read the start positions used to filter the batch's new records."""
        return self._read(STARTS, paging.PAGES_SCHEMA, [batch.number])

    def due_backlog(self, batch: BatchPlan) -> DataFrame:
        """Read the backlog records in the batch's page range."""
        pages = ",".join(map(str, range(batch.first_page, batch.end_page)))
        batch_numbers = [
            n for n in batch.backlogs if n < batch.number or not batch.direct_records
        ]
        return self._read(f"{BACKLOG}/page={{{pages}}}", schemas.RECORDS, batch_numbers)

    def direct_ends(self, batch: BatchPlan) -> DataFrame:
        """Read the batch's last directly delivered record for each shard with records remaining."""
        return self._read(
            f"{BACKLOG}/page={batch.end_page - 1}", schemas.RECORDS, [batch.number]
        )

    def released(self, batch: BatchPlan) -> DataFrame:
        """Read the records that were buffered until this batch's shard listing took effect."""
        return self._read(UNLISTED, schemas.RECORDS, batch.released)

    def call_for_batch(self) -> None:
        """Trigger another micro-batch, even if no new records have arrived."""
        if planned := self.folder.numbers():
            (self.folder / planned[-1] / MORE / uuid.uuid4().hex).touch()

    def tidy_up(self, committed: BatchPlan) -> None:
        """Delete data written by this run that no batch needs any more."""
        for batch_no in self._own.keys() & committed.backlogs:
            for page in range(committed.first_page, committed.end_page):
                self._own[batch_no].discard(f"{BACKLOG}/page={page}")
        for batch_no in self._expired(committed, list(self._own)):
            self._own.pop(batch_no).discard()

    def leftovers(self) -> list[str]:
        """List obsolete folders. A run only deletes the folders that it wrote itself."""
        committed = self.batch(self.last_finished())
        expired = [
            str(self.folder / n)
            for n in self._expired(committed, self.folder.numbers())
        ]
        pages = self.folder.in_all(f"{BACKLOG}/page=*").matches()
        return expired + [
            path for path in pages if int(path.split("=")[-1]) < committed.end_page
        ]

    def _expired(self, committed: BatchPlan, batch_numbers: list[int]) -> list[int]:
        oldest_retained = committed.number - settings.retained_batches(
            self.folder.spark
        )
        if not (expired := {n for n in batch_numbers if n < oldest_retained}):
            return []
        oldest = self.batch(oldest_retained)
        return sorted(
            expired
            - {oldest.plan, *oldest.backlogs, *oldest.unlisted, *oldest.released}
        )

    def _read(self, pattern: str, schema: str, batch_numbers: list[int]) -> DataFrame:
        paths = [
            path
            for n in batch_numbers
            for path in (self.folder / n / pattern).matches()
        ]
        return read_parquet(self.folder.spark, schema, paths)

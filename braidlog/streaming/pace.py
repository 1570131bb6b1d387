"""Rate limiting: per-shard fetch limits and the trigger interval."""

import math

from braidlog.operators.fetch import DEFAULT_FETCH_LIMIT, NO_FETCH_LIMIT
from braidlog.streaming.options import Options

DEFAULT_PAGE_RECORDS = 10_000
DEFAULT_PAUSE_MILLIS = 1000
DEFAULT_LISTING_MILLIS = 1000

# Options that are only supported with per-shard batching.
LIMIT_OPTIONS = (
    "maxFetchRecordsPerShard",
    "maxFetchTimeInMs",
    "maxRecordPerRead",
    "addIdleTimeBetweenReads",
    "idleTimeBetweenReadsInMs",
    "describeShardInterval",
)

# Approximate fixed overhead per batch. A lower time budget would only add batches.
_MIN_BATCH_MILLIS = 100
# Approximate ratio of the time to deliver records with their payloads to the time to count them.
_DELIVERY_PER_COUNT = 2


class FetchLimits:
    """Limits a batch to ``pages`` pages of ``page_records`` stored records per shard.

    Without a time budget, a batch is a single page the size of the fetch limit. With a budget, new
    records are split into pages based on how long they took to count, and the number of pages per
    batch adapts to the previous batch's duration. Both are fixed before a batch is delivered, so
    a replay returns the same rows.
    """

    def __init__(self, options: Options):
        self._cap = min(
            options.number("maxFetchRecordsPerShard", DEFAULT_FETCH_LIMIT),
            NO_FETCH_LIMIT,
        )
        self._budget_millis = options.number("maxFetchTimeInMs")
        idle_millis = options.number(
            "idleTimeBetweenReadsInMs", DEFAULT_PAUSE_MILLIS, least=0
        )
        self._pause_millis = (
            idle_millis if options.flag("addIdleTimeBetweenReads", False) else 0
        )
        page_size = options.number("maxRecordPerRead", DEFAULT_PAGE_RECORDS)

        self.page_records = (
            min(page_size, self._cap) if self._budget_millis else self._cap
        )
        self.pages = 1
        throttled_millis = max(self._pause_millis, self._budget_millis or 0)
        self.interval_millis = throttled_millis if self._pause_millis else 0
        self.listing_millis = options.millis(
            "describeShardInterval", DEFAULT_LISTING_MILLIS
        )

    def least_pages(self, counting_millis: float) -> int:
        """Return the minimum page count for new records, given the time taken to count them."""
        if not self._budget_millis:
            return 1
        batch_millis = max(self._budget_millis, _MIN_BATCH_MILLIS)
        return max(1, math.ceil(_DELIVERY_PER_COUNT * counting_millis / batch_millis))

    def adapt(self, num_pages: int, elapsed_millis: float) -> None:
        """Adjust the pages per batch based on the time taken to plan and deliver ``num_pages``."""
        if not self._budget_millis:
            return
        capacity = num_pages * self._budget_millis / max(elapsed_millis, 1)
        # Fixed overhead dominates short batches, so round up whenever a batch is under budget.
        target = (
            math.ceil(capacity)
            if elapsed_millis < self._budget_millis
            else int(capacity)
        )
        max_reads = self._budget_millis // max(self._pause_millis, 1)
        self.pages = max(1, min(target, max_reads, self._cap // self.page_records))

"""Record logs: sharded streams stored as Parquet on any Hadoop-compatible filesystem.

A log is a folder of numbered segments. Each holds a batch of records or a new shard listing, and
is committed atomically:

    000000000000/listing/
    000000000000/lost/            open shards dropped from this listing, if any
    000000000001/part=records/
    000000000001/part=refused/

A plain Parquet table with the stored record schema can be read as a log without a listing.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog import schemas
from braidlog.errors import ListingError
from braidlog.functions.numbers import to_sort_key, sort_key_to_digits
from braidlog.operators import resharding, topology
from braidlog.schemas import SHARD
from braidlog.sources.folder import Folder, Schema, read_parquet

LISTING_DIR = "listing"
LOST_SHARDS_DIR = "lost"
RECORDS_PARTITION = "part=records"
REJECTED_PARTITION = "part=refused"

LOST_SHARDS_SCHEMA = "stream_name string, shard_id string, segment bigint"

# A sequence number is the segment prefix plus this many digits, enough for any 64-bit row number.
_ROW_DIGITS = 20


@dataclass
class LogHead:
    """Metadata carried forward in each segment so that writers need not read earlier ones."""

    segment: int = -1
    listing_segment: int | None = None
    # Highest sequence number prefix so far; None (unknown) after a bulk load.
    number_prefix: int | None = 0
    last_batches: dict[str, int] = field(default_factory=dict)


class Log:
    """An append-only log of sharded streams, stored in one folder."""

    def __init__(self, spark: SparkSession, path: Folder | str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def head(self) -> LogHead:
        """Return the log's metadata as of the latest segment."""
        last_segment = self.folder.last_in_row()
        return (
            LogHead(**(self.folder / last_segment).read_note("head"))
            if last_segment >= 0
            else LogHead()
        )

    def is_plain_table(self) -> bool:
        return not (self.folder / 0).exists()

    def has_listing(self) -> bool:
        return self.head().listing_segment is not None

    def has_records(self) -> bool:
        return bool(self.folder.in_all(RECORDS_PARTITION).matches())

    def listing(self, segment: int | None = None) -> DataFrame:
        """Return the shard listing published in ``segment``, or the current one by default."""
        segment = self.head().listing_segment if segment is None else segment
        paths = [] if segment is None else [self.folder / segment / LISTING_DIR]
        return read_parquet(self.spark, schemas.LISTING, paths)

    def records(self) -> DataFrame:
        """Return all stored records without deaggregating them."""
        if self.is_plain_table():
            return self.folder.read(schemas.RECORDS)
        return self.table(RECORDS_PARTITION, schemas.RECORDS)

    def record_folder(self) -> Folder:
        """Return the path or glob that covers all current and future record files."""
        return (
            self.folder
            if self.is_plain_table()
            else self.folder.in_all(RECORDS_PARTITION)
        )

    def lost_shards(self) -> DataFrame:
        """Return open shards dropped from the listing, with the ``segment`` that dropped them."""
        return self.table(LOST_SHARDS_DIR, LOST_SHARDS_SCHEMA)

    def refused(self) -> DataFrame:
        """Return the rows rejected by sinks, each with its rejection reason."""
        return self.table(REJECTED_PARTITION, schemas.REJECTED_ROWS)

    def table(self, subdir: str, schema: Schema) -> DataFrame:
        """Read ``subdir`` across all segments."""
        return read_parquet(self.spark, schema, self.folder.in_all(subdir).matches())

    def publish_listing(self, listing_df: DataFrame) -> None:
        """Replace the shard listing for all streams."""
        self._change_listing(lambda _listing_df, _head: listing_df)

    def create_streams(self, stream_names: Sequence[str], shards: int) -> None:
        """Create streams, each with ``shards`` open shards that split the hash key range evenly."""
        streams_df = self.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(stream_names))).alias("stream_name")
        )

        def add_streams(listing_df: DataFrame, _head: LogHead) -> DataFrame:
            if existing := listing_df.where(
                F.col("stream_name").isin(*stream_names)
            ).first():
                raise ListingError(f"Stream {existing.stream_name} exists already")
            return listing_df.unionByName(
                resharding.build_uniform_listing(streams_df, shards)
            )

        self._change_listing(add_streams)

    def split_shard(self, stream_name: str, shard_id: str, hash_key: int) -> None:
        """Close a shard and open two child shards, the upper one starting at ``hash_key``."""
        self._change_listing(
            lambda listing_df, head: resharding.split_shard(
                listing_df, stream_name, shard_id, hash_key, self._last_number(head)
            )
        )

    def merge_shards(
        self, stream_name: str, shard_id: str, adjacent_shard_id: str
    ) -> None:
        """Close two adjacent shards and open one child shard in their place."""
        self._change_listing(
            lambda listing_df, head: resharding.merge_shards(
                listing_df,
                stream_name,
                shard_id,
                adjacent_shard_id,
                self._last_number(head),
            )
        )

    def load(self, records_df: DataFrame) -> None:
        """Bulk load records that already have shard IDs and sequence numbers, such as an export.

        Sequence numbers must exceed those already stored in each shard. Extra columns are kept.
        """
        with self.next_segment(self.head()) as (temp_folder, head):
            records_df.write.parquet((temp_folder / RECORDS_PARTITION).path)
            head.number_prefix = None

    @contextmanager
    def next_segment(self, prev_head: LogHead) -> Iterator[tuple[Folder, LogHead]]:
        """Yield a temp folder and its head, and commit them as the next segment on success.

        Raises ``FileExistsError`` if another segment was committed after ``prev_head``. This
        prevents records from being committed to a shard that was closed during the write.
        """
        head = replace(
            prev_head,
            segment=prev_head.segment + 1,
            last_batches=dict(prev_head.last_batches),
        )
        with (self.folder / head.segment).draft() as temp_folder:
            yield temp_folder, head
            temp_folder.write_note("head", asdict(head))

    def new_numbers(self, head: LogHead, row_no: Column) -> Column:
        """Allocate a segment's sequence numbers in ``row_no`` order, above all existing ones."""
        head.number_prefix = self._number_prefix(head) + 1
        padded_row_no = F.lpad(row_no.cast("string"), _ROW_DIGITS, "0")
        return F.concat(F.lit(str(head.number_prefix)), padded_row_no)

    def _change_listing(
        self, transform: Callable[[DataFrame, LogHead], DataFrame]
    ) -> None:
        with self.next_segment(self.head()) as (temp_folder, head):
            old_listing_df = self.listing(head.listing_segment)
            new_listing_df = (temp_folder / LISTING_DIR).write(
                transform(old_listing_df, head)
            )
            lost_shards_df = old_listing_df.where(topology.is_open()).join(
                new_listing_df, SHARD, "anti"
            )
            if head.listing_segment is not None and not lost_shards_df.isEmpty():
                segment_col = F.lit(head.segment).cast("long").alias("segment")
                (temp_folder / LOST_SHARDS_DIR).write(
                    lost_shards_df.select(*SHARD, segment_col)
                )
            head.listing_segment = head.segment

    def _last_number(self, head: LogHead) -> int:
        return (self._number_prefix(head) + 1) * 10**_ROW_DIGITS - 1

    def _number_prefix(self, head: LogHead) -> int:
        if head.number_prefix is None:
            max_sequence_number = sort_key_to_digits(
                F.max(to_sort_key("sequence_number"))
            )
            head.number_prefix = (
                int(self.records().agg(max_sequence_number).first()[0] or 0)
                // 10**_ROW_DIGITS
            )
        return head.number_prefix

"""Pack tokenized documents into as few training sequences as possible.

A single bin-packing plan is computed for the whole corpus from the histogram of piece lengths,
whose row count is bounded by the sequence capacity. Spark then indexes the pieces of each length
and maps each index to a slot in the plan.
"""

from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from braidlog import settings
from braidlog.llm.bin_packing import BinPattern, pack_sizes
from braidlog.llm.bpe import ID_BYTES
from braidlog.llm.frames import nest_row, hash_bucket, unnest_row
from braidlog.sources.scratch import stage

_SLICES_PER_TASK = 4
_SLOT_FIELDS = ["length", "first", "end", "each", "first_sequence", "first_offset"]


def split_into_pieces(
    docs: DataFrame, token_ids: Column, capacity: int, end_id: int
) -> DataFrame:
    """Append ``end_id`` to each document's ``token_ids`` and split them into one row per piece.

    Only documents longer than ``capacity`` tokens are split; the first piece may be short and the
    rest are full. Adds ``piece`` (0-based), ``start``, ``length`` and the piece's ``ids``, and
    drops ``text``. A document with no tokens yields one piece containing only the end token.
    """
    terminated_ids = F.concat(
        F.coalesce(token_ids, F.lit(b"")), F.lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    num_tokens = (F.length("all_ids") / ID_BYTES).cast("long")
    end_offsets = F.sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity)
    )

    def build_piece(end: Column, index: Column) -> Column:
        length = F.least(end, F.lit(capacity))
        piece_ids = F.substr(
            F.col("all_ids"), (end - length) * ID_BYTES + 1, length * ID_BYTES
        )
        return F.struct(index.cast("long"), end - length, length, piece_ids)

    piece_cols = ["piece", "start", "length", "ids"]
    nested = nest_row(docs, all_ids=terminated_ids).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    pieces = nested.select(
        "row", F.inline(F.transform(end_offsets, build_piece)).alias(*piece_cols)
    )
    return unnest_row(pieces, *piece_cols).drop("text")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset``, leaving no gaps.

    Every row gets its own slot, including duplicates. ``length`` must be between 1 and
    ``capacity``. Pieces of equal length are placed by a hash of their ``doc_id``.
    """
    spark = pieces.sparkSession
    length = F.zeroifnull(F.col("length").cast("long"))
    nested = stage(nest_row(pieces, length=length, id=F.col("doc_id")))
    histogram = dict(nested.groupBy("length").count().limit(capacity + 1).collect())
    slots = spark.createDataFrame(_slots(pack_sizes(histogram, capacity)))

    index = F.col("number")
    assigned = _with_index_per_length(nested, histogram).join(
        F.broadcast(slots), "length"
    )
    assigned = assigned.where((F.col("first") <= index) & (index < F.col("end")))
    return unnest_row(
        assigned,
        sequence_id=F.expr("first_sequence + (number - first) div each"),
        offset=F.expr("first_offset + (number - first) % each * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _slots(patterns: list[BinPattern]) -> pa.Table:
    """Map each run of equal lengths in a pattern to the range of piece indices that fills it."""
    slots, next_index, sequence_id = [], Counter(), 0
    for sizes, num_bins in patterns:
        offset = 0
        for length, run in groupby(sizes):
            per_bin = len(list(run))
            slots.append(
                (
                    length,
                    next_index[length],
                    next_index[length] + per_bin * num_bins,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            next_index[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins
    schema = pa.schema(dict.fromkeys(_SLOT_FIELDS, pa.int64()))
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_FIELDS, s, strict=True)) for s in slots], schema
    )


def _with_index_per_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add ``number``, a 0-based row index within each length.

    Frequent lengths are salted into slices that are indexed separately. There are at most four
    slices per task plus one per length, which bounds the size of both broadcast tables.
    """
    spark = df.sparkSession
    rows_per_slice = (
        sum(histogram.values())
        // (_SLICES_PER_TASK * settings.shuffle_partitions(spark))
        + 1
    )
    columns = [
        list(histogram),
        [count // rows_per_slice + 1 for count in histogram.values()],
    ]
    schema = pa.schema({"length": pa.int64(), "slices": pa.int64()})
    slice_counts = F.broadcast(spark.createDataFrame(pa.table(columns, schema=schema)))
    salted = df.join(slice_counts, "length").withColumn(
        "slice", hash_bucket(F.col("slices"), "id")
    )

    slice_sizes = salted.groupBy("length", "slice").count()
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_offsets = slice_sizes.select(
        "length", "slice", (running_total - F.col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("id")
    )
    joined = salted.join(F.broadcast(slice_offsets), ["length", "slice"])
    return joined.withColumn("number", F.col("before") + row_number - 1)

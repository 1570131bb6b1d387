"""Shuffle many small fixed-width records as compressed messages.

A corpus yields about one hash per word. As Spark rows these would be several times the size of the
text, so each task packs all its records for a target into a single binary value for the shuffle.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from braidlog.llm.arrays import run_start_mask

MESSAGE_SCHEMA = "to long, lane long, payload binary"

# Maximum targets per task. Above this, messages hold too few records to amortize their overhead.
FAN_OUT = 1024


def compress_records(records: np.ndarray) -> bytes:
    """Compress records with zstd, transposing them into byte planes to group similar bytes."""
    byte_planes = records.view(np.uint8).reshape(-1, records.dtype.itemsize).T.tobytes()
    return len(records).to_bytes(4, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_records(payloads: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decompress the payloads and concatenate their records in order."""
    chunks = [np.empty((dtype.itemsize, 0), np.uint8)]
    for payload in payloads.to_pylist():
        num_bytes = int.from_bytes(payload[:4], "little") * dtype.itemsize
        byte_planes = pa.decompress(payload[4:], num_bytes, "zstd", asbytes=True)
        chunks.append(np.frombuffer(byte_planes, np.uint8).reshape(dtype.itemsize, -1))
    return np.ascontiguousarray(np.hstack(chunks).T).reshape(-1).view(dtype)


def build_message_table(
    to: Sequence[int], lanes: Sequence[int], payloads: Sequence[bytes]
) -> pa.Table:
    schema = pa.schema({"to": pa.int64(), "lane": pa.int64(), "payload": pa.binary()})
    return pa.table([to, lanes, payloads], schema=schema)


def apply_per_target(
    messages_df: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group messages by target and call ``func`` with each target's id and messages."""
    return messages_df.groupBy("to").applyInArrow(
        lambda key, group: func(key[0].as_py(), group), schema
    )


class ShuffleRouter:
    """Routes records of one dtype to one of ``num_targets`` targets, based on their ``to`` field.

    With more than :data:`FAN_OUT` targets, records are first shuffled by target range and then
    repacked. Each range is salted with one ``lane`` value per target, so group sizes do not grow.
    """

    def __init__(self, num_targets: int, **fields: str):
        self.dtype = np.dtype([("to", "u4"), *fields.items()])
        self._ranges = [1]
        while self._ranges[0] * FAN_OUT < num_targets:
            self._ranges.insert(0, self._ranges[0] * FAN_OUT)

    def records(self, to: np.ndarray, **fields: np.ndarray | int) -> np.ndarray:
        records = np.empty(len(to), self.dtype)
        for name, values in {"to": to, **fields}.items():
            records[name] = values
        return records

    def send(self, sender_id: int, records: np.ndarray) -> pa.Table:
        """Serialize records into :data:`MESSAGE_SCHEMA` rows. Runs on executors."""
        return _records_to_messages(records, sender_id, self._ranges[0])

    def carry(self, messages_df: DataFrame) -> DataFrame:
        """Apply any intermediate shuffles so that ``to`` holds each message's final target."""
        for range_width in self._ranges[1:]:
            messages_df = self._repacked(messages_df, range_width)
        return messages_df

    def receive(self, messages: pa.Table) -> np.ndarray:
        """Deserialize a group of messages into records. Runs on executors."""
        return decompress_records(messages["payload"], self.dtype)

    def _repacked(self, messages_df: DataFrame, range_width: int) -> DataFrame:
        def repack(key, group):
            return _records_to_messages(
                self.receive(group), key[1].as_py(), range_width
            )

        return messages_df.groupBy("to", "lane").applyInArrow(repack, MESSAGE_SCHEMA)


def _records_to_messages(
    records: np.ndarray, sender_id: int, range_width: int
) -> pa.Table:
    to = records["to"] // range_width
    order = np.argsort(to, kind="stable")
    to, records = to[order], records.take(order)
    starts = np.flatnonzero(run_start_mask(to))
    payloads = [
        compress_records(records[start:end])
        for start, end in pairwise([*starts, len(to)])
    ]
    return build_message_table(
        to[starts].tolist(), [sender_id % range_width] * len(starts), payloads
    )

"""Many texts as one array of bytes, and hashes of their words and windows, for use in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd constants of the SplitMix64 generator.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# So many items are hashed at a time, which keeps the temporary arrays in the processor's cache.
_CHUNK_SIZE = 16_384


class Spans(NamedTuple):
    """Stretches of bytes. Those of text ``i`` are numbered ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBuffer(NamedTuple):
    """Texts laid end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """The values of a string or binary column without nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def lowered(self) -> TextBuffer:
        """With A to Z in lower case."""
        return TextBuffer(
            self.data | (self.within("A", "Z").view(np.uint8) << 5), self.offsets
        )

    def within(self, first: str, last: str) -> np.ndarray:
        """Which bytes lie in a range of characters, both ends included."""
        return self.data - ord(first) <= ord(last) - ord(first)

    def words(self) -> Spans:
        """The runs of anything but ASCII white space."""
        return self.runs((self.data != ord(" ")) & ~self.within("\t", "\r"))

    def runs(self, inside: np.ndarray) -> Spans:
        """The longest stretches of marked bytes that stay within a text."""
        goes_on = np.zeros(len(inside) + 1, bool)
        goes_on[1:-1] = inside[1:] & inside[:-1]
        goes_on[self.offsets] = False
        starts = np.flatnonzero(inside & ~goes_on[:-1])
        ends = np.flatnonzero(inside & ~goes_on[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, spans: Spans) -> TextBuffer:
        """What is left when ``spans``, which do not overlap, are cut out."""
        gone = coverage_mask(len(self.data), spans.starts, spans.ends)
        shifts = lengths_to_offsets(spans.ends - spans.starts)[spans.offsets]
        return TextBuffer(self.data[~gone], self.offsets - shifts)

    def eight_bytes(self) -> np.ndarray:
        """For every place, the eight bytes from there as one number."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each given stretch of bytes."""
        loads = self.eight_bytes()
        hashes = np.empty(len(starts), np.uint64)
        for part in iter_slices(len(starts), _CHUNK_SIZE):
            chunks = (ends[part] - starts[part] + 7) >> 3
            places = concat_ranges(starts[part], chunks, step=8)
            left = (np.repeat(ends[part], chunks) - places).astype(np.uint64)
            own_bytes = loads[places] << (64 - 8 * np.minimum(left, 8))
            hashes[part] = segment_sums(
                mix64(own_bytes + left * _HASH_MULTIPLIERS[0]),
                lengths_to_offsets(chunks),
            )
        return hashes


def iter_text_chunks(columns: Iterable[pa.Array], size: int) -> Iterator[TextBuffer]:
    """The texts in order, in portions of about ``size`` bytes, or more if one text is longer."""
    for column in columns:
        data, offsets = TextBuffer.of(column)
        firsts = np.flatnonzero(run_start_mask(offsets[:-1] // size))
        for first, end in pairwise([*firsts, len(column)]):
            part = offsets[first : end + 1]
            yield TextBuffer(data[part[0] : part[-1]], part - part[0])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)


def window_hashes(
    values: np.ndarray, starts: np.ndarray, steps: Iterable[int], variant: int = 0
) -> np.ndarray:
    """A hash of the values that lie ``steps`` after each start. Variants 0 to 2 are unrelated."""
    hashes = np.zeros(len(starts), np.uint64)
    steps = list(steps)
    for part in iter_slices(len(starts), _CHUNK_SIZE):
        state = hashes[part]
        for step in steps:
            state += values[step:][starts[part]]
            state *= _HASH_MULTIPLIERS[variant]
            state ^= state >> 29
        hashes[part] = mix64(state)
    return hashes


def hashes_to_buckets(hashes: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """Map hashes evenly to 0 .. ``count`` - 1 by their high bits, keeping their order."""
    return (hashes >> 33).astype(np.int64) * count >> 31


def iter_slices(count: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, count, step))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every item, the number of the list that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``owners(offsets)[places]``, for few places."""
    return np.searchsorted(offsets, places, "right") - 1


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """``counts[i]`` numbers from ``starts[i]`` on, for each ``i`` in turn."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of integers or flags; unsigned sums wrap around."""
    running = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, running.dtype), running])[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_start_indices(*columns: np.ndarray) -> np.ndarray:
    """For each row, the first row of its run of equal rows."""
    starts = run_start_mask(*columns)
    return np.flatnonzero(starts)[np.cumsum(starts) - 1]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the stretches, which may overlap."""
    edges = np.concatenate([[0], starts, ends])
    steps = np.repeat([0, 1, -1], [1, len(starts), len(ends)])
    order = np.argsort(edges, kind="stable")
    return np.repeat(np.cumsum(steps[order]) > 0, np.diff(edges[order], append=size))


def index_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each value in ``known``, or -1."""
    return pc.index_in(pa.array(values), pa.array(known)).fill_null(-1).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a column of lists of numbers."""
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )

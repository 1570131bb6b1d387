"""Frames: stored records that pack many user records.

A frame is four magic bytes, a Protocol Buffers body and the MD5 of that body. Recognizing and
building frames is done with built-in functions; only reading a body needs Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from braidlog.functions import frame_body

# The envelope of the aggregated record format.
MAGIC = bytes.fromhex("F3899AC2")
CHECKSUM_BYTES = 16
ENVELOPE_BYTES = len(MAGIC) + CHECKSUM_BYTES


def has_magic(data: Column | str) -> Column:
    """Whether ``data`` starts like a frame."""
    return F.substring(data, 1, len(MAGIC)) == F.lit(MAGIC)


def has_envelope(data: Column | str) -> Column:
    """Whether ``data`` starts like a frame and is long enough to be one."""
    return has_magic(data) & (F.length(data) > ENVELOPE_BYTES)


def is_frame(data: Column | str) -> Column:
    """Whether ``data`` has the magic bytes, a body and that body's checksum."""
    checksum = F.substring(data, -CHECKSUM_BYTES, CHECKSUM_BYTES)
    return has_envelope(data) & (F.unhex(F.md5(_extract_body(data))) == checksum)


def decode_frame(data: Column | str) -> Column:
    """A struct of ``records`` and ``fault``, both null unless ``data`` is a frame.

    A sound frame has ``records``, an array of ``key``, ``data`` and explicit ``hash_key``; any
    other frame has a ``fault``. Only the bodies of frames are sent to Python.
    """
    read = F.arrow_udf(frame_body.read_bodies, frame_body.CONTENTS)
    return read(F.when(is_frame(data), _extract_body(data)))


def sub_record_count(data: Column | str) -> Column:
    """The number of sub-records of a sound frame, else null. No payload comes back from Python."""
    count = F.arrow_udf(frame_body.count_sub_records, "int")
    return count(F.when(is_frame(data), _extract_body(data)))


def build_body(keys: Column, rows: Column) -> Column:
    """The body for ``rows`` of ``partition_key`` and ``data``, whose distinct keys are ``keys``."""

    def sub_record(row: Column) -> Column:
        key_index = _encode_varint(F.array_position(keys, row["partition_key"]) - 1)
        data = _encode_length_delimited(frame_body.DATA_TAG, row["data"])
        return F.concat(_encode_tag(frame_body.KEY_INDEX_TAG), key_index, data)

    key_table = F.transform(
        keys,
        lambda key: _encode_length_delimited(frame_body.KEY_TAG, key.cast("binary")),
    )
    sub_records = F.transform(
        F.transform(rows, sub_record),
        lambda message: _encode_length_delimited(frame_body.SUB_RECORD_TAG, message),
    )
    # Casts between binary and string keep every byte, and joining strings takes linear time.
    return F.array_join(
        F.concat(key_table, sub_records).cast("array<string>"), ""
    ).cast("binary")


def build_frame(body: Column | str) -> Column:
    """The frame around ``body``."""
    return F.concat(F.lit(MAGIC), body, F.unhex(F.md5(body)))


def escape_payload(partition_key: Column, data: Column) -> Column:
    """The bytes to store so that readers get ``data`` back as one user record.

    That is ``data`` itself, unless it is a frame: readers would unpack that, so it is wrapped.
    """
    row = F.struct(partition_key.alias("partition_key"), data.alias("data"))
    wrapped = build_frame(build_body(F.array(partition_key), F.array(row)))
    return F.when(is_frame(data), wrapped).otherwise(data)


def _extract_body(data: Column | str) -> Column:
    return F.substring(data, len(MAGIC) + 1, F.length(data) - ENVELOPE_BYTES)


def _encode_tag(tag: int) -> Column:
    return F.lit(bytes([tag]))


def _encode_length_delimited(tag: int, value: Column) -> Column:
    return F.concat(_encode_tag(tag), _encode_varint(F.length(value)), value)


def _encode_varint(number: Column) -> Column:
    """The shortest varint of a number below 2^21, which is twice the largest record."""
    first = (number % 0x80) + 0x80
    rest = F.shiftright(number, 7)
    second = (rest % 0x80) + 0x80
    big_endian = (
        F.when(rest == 0, number)
        .when(rest < 0x80, F.shiftleft(first, 8) + rest)
        .otherwise(
            F.shiftleft(first, 16) + F.shiftleft(second, 8) + F.shiftright(number, 14)
        )
    )
    return F.unhex(F.hex(big_endian))

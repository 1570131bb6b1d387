"""Aggregated record frames encoded by hand, independently of the library's encoder."""

from hashlib import md5

MAGIC = b"\xf3\x89\x9a\xc2"


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_length_delimited_field(field_number: int, value: bytes) -> bytes:
    return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value


def encode_varint_field(field_number: int, value: int) -> bytes:
    return encode_varint(field_number * 8) + encode_varint(value)


def encode_sub_record(
    key_index: int, data: bytes, hash_key_index: int | None = None
) -> bytes:
    hash_key_field = (
        b"" if hash_key_index is None else encode_varint_field(2, hash_key_index)
    )
    return encode_length_delimited_field(
        3,
        encode_varint_field(1, key_index)
        + hash_key_field
        + encode_length_delimited_field(3, data),
    )


def wrap_in_envelope(body: bytes) -> bytes:
    return MAGIC + body + md5(body).digest()


def frame(*records: tuple[str, bytes]) -> bytes:
    keys = list(dict.fromkeys(key for key, _ in records))
    key_table = b"".join(encode_length_delimited_field(1, key.encode()) for key in keys)
    return wrap_in_envelope(
        key_table
        + b"".join(encode_sub_record(keys.index(key), data) for key, data in records)
    )


_KEY_FIELD = encode_length_delimited_field(1, b"k")
_VALID_BODY = _KEY_FIELD + encode_sub_record(0, b"x")

# Valid edge-case frames, each paired with its expected payloads.
VALID_FRAMES = {
    "no_sub_records": (wrap_in_envelope(_KEY_FIELD), []),
    "keys_last": (wrap_in_envelope(encode_sub_record(0, b"x") + _KEY_FIELD), [b"x"]),
    "data_first": (
        wrap_in_envelope(
            _KEY_FIELD
            + encode_length_delimited_field(
                3, encode_length_delimited_field(3, b"x") + encode_varint_field(1, 0)
            )
        ),
        [b"x"],
    ),
    "empty_and_equal": (frame(("k", b""), ("k", b"")), [b"", b""]),
    "unknown_fields": (
        wrap_in_envelope(
            encode_varint_field(9, 2**63) + b"\x4d1234\x4912345678" + _VALID_BODY
        ),
        [b"x"],
    ),
    "unknown_group": (
        wrap_in_envelope(b"\x4b" + encode_sub_record(5, b"no") + b"\x4c" + _VALID_BODY),
        [b"x"],
    ),
    "data_twice": (
        wrap_in_envelope(
            _KEY_FIELD
            + encode_length_delimited_field(
                3,
                b"\x08\x00"
                + encode_length_delimited_field(3, b"a")
                + encode_length_delimited_field(3, b"b"),
            )
        ),
        [b"b"],
    ),
    "padded_varint": (
        wrap_in_envelope(
            _KEY_FIELD
            + encode_length_delimited_field(
                3, b"\x08\x80\x00" + encode_length_delimited_field(3, b"x")
            )
        ),
        [b"x"],
    ),
    "unused_bad_hash_key": (
        wrap_in_envelope(encode_length_delimited_field(2, b"oops") + _VALID_BODY),
        [b"x"],
    ),
    "nested": (
        frame(("k", wrap_in_envelope(_VALID_BODY))),
        [wrap_in_envelope(_VALID_BODY)],
    ),
    "long": (frame(("k", b"y" * 20_000)), [b"y" * 20_000]),
}


def _build_frame_with_hash_key(hash_key: bytes) -> bytes:
    return wrap_in_envelope(
        _VALID_BODY
        + encode_length_delimited_field(2, hash_key)
        + encode_sub_record(0, b"y", 0)
    )


# Intentionally corrupt frames, each paired with its expected failure reason.
CORRUPT_FRAMES = {
    "only_magic": (MAGIC, "too_short"),
    "empty_body": (wrap_in_envelope(b""), "too_short"),
    "wrong_checksum": (wrap_in_envelope(_VALID_BODY)[:-1] + b"!", "bad_checksum"),
    "cut_off": (
        wrap_in_envelope(_VALID_BODY + encode_sub_record(0, b"yyy")[:-1]),
        "bad_body",
    ),
    "no_data": (
        wrap_in_envelope(
            _VALID_BODY + encode_length_delimited_field(3, encode_varint_field(1, 0))
        ),
        "bad_body",
    ),
    "no_key_index": (
        wrap_in_envelope(
            _VALID_BODY
            + encode_length_delimited_field(3, encode_length_delimited_field(3, b"y"))
        ),
        "bad_body",
    ),
    "empty_sub_record": (
        wrap_in_envelope(_VALID_BODY + encode_length_delimited_field(3, b"")),
        "bad_body",
    ),
    "field_zero": (wrap_in_envelope(_VALID_BODY + b"\x00\x00"), "bad_body"),
    "unknown_wire_type": (wrap_in_envelope(_VALID_BODY + b"\x0f"), "bad_body"),
    "endless_varint": (
        wrap_in_envelope(_VALID_BODY + b"\x48" + b"\xff" * 11),
        "bad_body",
    ),
    "unclosed_group": (wrap_in_envelope(_VALID_BODY + b"\x4b"), "bad_body"),
    "key_index": (
        wrap_in_envelope(_VALID_BODY + encode_sub_record(1, b"y")),
        "bad_index",
    ),
    "huge_key_index": (
        wrap_in_envelope(_VALID_BODY + encode_sub_record(2**64 - 1, b"y")),
        "bad_index",
    ),
    "hash_key_index": (
        wrap_in_envelope(_VALID_BODY + encode_sub_record(0, b"y", 0)),
        "bad_index",
    ),
    "signed_hash_key": (_build_frame_with_hash_key(b"-1"), "bad_hash_key"),
    "empty_hash_key": (_build_frame_with_hash_key(b""), "bad_hash_key"),
    "huge_hash_key": (_build_frame_with_hash_key(b"%d" % 2**128), "bad_hash_key"),
}

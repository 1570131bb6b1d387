import json
import time
from random import Random

import pyarrow as pa
import pytest
from hypothesis import strategies
from pyspark.sql import functions as F

from braidlog import schemas
from braidlog.functions import numbers
from braidlog.functions.strict_json import parse_json_fields
from braidlog.operators import events, offsets, unpacking
from tests.support import wire
from tests.support.tables import timestamp_at


def create_records_df(spark, frames):
    rows = [
        ("s", "shard", name, "outer", timestamp_at(), data)
        for name, (data, _) in frames.items()
    ]
    return spark.createDataFrame(rows, schemas.RECORDS)


def test_hash_key_conversion_and_arithmetic_are_exact(spark):
    rng = Random(1)
    keys = [0, 1, 2**64 - 1, 2**64, 10**20 - 1, 10**20, 10**38, 2**127, 2**128 - 1]
    keys += [rng.getrandbits(bits) for bits in range(1, 129)]
    hex_key = numbers.hash_key_to_hex("key")
    next_key = numbers.shift_hash_key("key", 1)
    result_df = spark.createDataFrame(
        [(str(key),) for key in keys], "key string"
    ).select(
        hex_key,
        numbers.hash_key_to_digits(hex_key),
        next_key,
        numbers.shift_hash_key(next_key, -1),
    )
    assert result_df.collect() == [
        (f"{key:032x}", str(key), str(key + 1), str(key)) for key in keys
    ]


def test_sort_keys_preserve_numeric_order(spark):
    texts = ["10", "9", "0", "0011", "1" + "0" * 128, "9" * 128, "100"]
    sort_key = numbers.to_sort_key("text")
    sorted_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).orderBy(sort_key)
    actual = [
        row[0]
        for row in sorted_df.select(numbers.sort_key_to_digits(sort_key)).collect()
    ]
    assert actual == [str(number) for number in sorted(map(int, texts))]


def test_edge_case_frames_are_unpacked_non_recursively(spark):
    unpacked_df = unpacking.unpack(create_records_df(spark, wire.VALID_FRAMES))
    assert unpacked_df.select(
        "sequence_number", "sub_sequence", "partition_key", "data"
    ).collect() == [
        (name, sub_sequence, "k", data)
        for name, (_, payloads) in wire.VALID_FRAMES.items()
        for sub_sequence, data in enumerate(payloads)
    ]


def test_corrupt_frames_pass_through_unchanged_and_report_reason(spark):
    records_df = create_records_df(spark, wire.CORRUPT_FRAMES)
    assert (
        unpacking.unpack(records_df).select(records_df.columns).collect()
        == records_df.collect()
    )
    reasons = (
        unpacking.find_corrupt_frames(records_df)
        .select("sequence_number", "reason")
        .collect()
    )
    assert dict(reasons) == {
        name: reason for name, (_, reason) in wire.CORRUPT_FRAMES.items()
    }


_SUB_RECORDS = strategies.lists(
    strategies.tuples(strategies.text(), strategies.binary())
)


# Synthetic test payloads, most of them intentionally malformed.
_EVENT_TEMPLATE = '{"id":"a","kind":"k","ts":1%s}'
_PAYLOAD_VALIDITY = {
    _EVENT_TEMPLATE % "": True,
    " \n" + _EVENT_TEMPLATE % ',"more":[{}]' + "\t": True,
    _EVENT_TEMPLATE % ',"more":1,"more":2': True,
    _EVENT_TEMPLATE % ',"value":"x","n":1.5,"ref":3': True,
    _EVENT_TEMPLATE % ',"id":5': False,
    _EVENT_TEMPLATE % ".0": False,
    _EVENT_TEMPLATE % "e3": False,
    _EVENT_TEMPLATE % ",": False,
    _EVENT_TEMPLATE % ',"value":NaN': False,
    _EVENT_TEMPLATE % ',"n":01': False,
    _EVENT_TEMPLATE % ',"ref":"\t"': False,
    _EVENT_TEMPLATE % "" + "]": False,
    _EVENT_TEMPLATE % "" + '],"whole":true}': False,
    _EVENT_TEMPLATE % "" + '],"more":[': False,
    _EVENT_TEMPLATE % ',"ref":"\\q,"n":1': False,
    (_EVENT_TEMPLATE % "") * 2: False,
    (_EVENT_TEMPLATE % "").replace('"', "'"): False,
    (_EVENT_TEMPLATE % "").replace("id", "ID"): False,
    json.dumps(_EVENT_TEMPLATE % ""): False,
    "null": False,
    "": False,
}


def test_event_must_be_a_single_valid_json_object(spark):
    payloads_df = spark.createDataFrame(
        [(text.encode(),) for text in _PAYLOAD_VALIDITY], "data binary"
    )
    result_df = events.with_event_fields(payloads_df).select(
        F.col("data").cast("string"), "is_event"
    )
    assert dict(result_df.collect()) == _PAYLOAD_VALIDITY


def parse_json_with_python(text, field_types):
    def reject_constant(constant):
        raise ValueError(constant)

    def coerce_value(value, data_type):
        if data_type == "double":
            return float(value) if type(value) in (int, float) else None
        if data_type == "bigint":
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        return value if type(value) is str else None

    try:
        fields = json.loads(text, parse_constant=reject_constant)
        return tuple(
            coerce_value(fields.get(name), data_type)
            for name, data_type in field_types.items()
        )
    except (ValueError, AttributeError):
        return None


def test_parse_json_fields_matches_python_on_fuzzed_input(spark):
    rng = Random(2)
    field_types = {"s": "string", "i": "bigint", "d": "double"}
    seed_texts = [
        '{"s":"a\\n\\u00e9","i":-12,"d":1.5e2,"x":{"s":1,"y":"}"}}',
        '{"x":[1,{"i":2}], "d":7, "i":9223372036854775807, "s":"", "z":null}',
    ]
    texts = []
    for _ in range(6000):
        text = rng.choice(seed_texts)
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *'"\\{}[],:0.e- \tsid'])
            text = text[:index] + replacement + text[index + rng.randrange(2) :]
        texts.append(text)
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_rows = df.select(
        "text", parse_json_fields(F.col("text"), field_types)
    ).collect()
    assert [
        text
        for text, fields in parsed_rows
        if fields != parse_json_with_python(text, field_types)
    ] == []


_OFFSET_TEMPLATE = '{"metadata":{"batchId":"%s","streamName":"s"}%s}'
_SHARD_TEMPLATE = ',"a":{"iteratorType":%s,"iteratorPosition":%s}'


@pytest.mark.parametrize(
    ("text", "positions"),
    [
        (_OFFSET_TEMPLATE % (-1, ""), []),
        (
            _OFFSET_TEMPLATE % (1, _SHARD_TEMPLATE % ('"l\\u0061test"', '"7"')),
            [("a", "LATEST", "")],
        ),
        (
            _OFFSET_TEMPLATE % (1, _SHARD_TEMPLATE % ('"At_Timestamp"', '"07"')),
            [("a", "AT_TIMESTAMP", "07")],
        ),
        (_OFFSET_TEMPLATE % (1, _SHARD_TEMPLATE % ('"AT_TIMESTAMP"', "7")), None),
        (_OFFSET_TEMPLATE % (1, _SHARD_TEMPLATE % ('"AT_TIMESTAMP"', '"7\\n"')), None),
        (_OFFSET_TEMPLATE % (1, _SHARD_TEMPLATE % ('"LATEST"', "null")), None),
        (_OFFSET_TEMPLATE % (1, _SHARD_TEMPLATE % ('"late\\u017ft"', '""')), None),
        (_OFFSET_TEMPLATE % (1, _SHARD_TEMPLATE % ('"LATEST"', '""') * 2), None),
        (_OFFSET_TEMPLATE % (2**63, ""), None),
        (_OFFSET_TEMPLATE % (1, ","), None),
        (_OFFSET_TEMPLATE % (1, ',"a":{}'), None),
    ],
)
def test_offset_json_parsing_is_all_or_nothing(spark, text, positions):
    parsed_df = offsets.with_parsed_offset(spark.range(1, numPartitions=1), F.lit(text))
    assert parsed_df.select("offset.positions").first()[0] == positions

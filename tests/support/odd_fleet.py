"""Generate a small synthetic fleet dataset that consists mostly of edge cases.

Values are drawn from short lists, so that ties, boundaries and collisions are frequent.
"""

import json
from pathlib import Path
from random import Random

from tests.support import wire
from tests.support.tables import add_rows, timestamp_at, millis, format_shard_id

LISTED_STREAMS = ["orders", "Orders", "words", "integers", "wide", "idle"]
STREAMS = [*LISTED_STREAMS, "deleted"]
CATALOG = [
    ("orders", "sales", "json", 72),
    ("Orders", None, "json", None),
    ("words", "sales", "text", 2**31 - 1),
    ("integers", "Sales", "integer", 0),
    ("wide", "", "JSON", 48),
    ("idle", "ops", None, 24),
]

PARTITION_KEYS = ["hot"] * 6 + [
    "Hot",
    "hot ",
    " ",
    "\u00e9",
    "e\u0301",
    "\uffee",
    "\U0001f600" * 256,
]
SEQUENCE_NUMBERS = [
    *range(130),
    *range(990, 1010),
    *(10**n + k for n in (38, 55, 128) for k in (-1, 0, 1)),
]
TEXT_PAYLOADS = [
    b"",
    b"word",
    b"Word",
    b"word\n",
    b"\xff",
    b"\xc3",
    b"\xed\xa0\x80",
    b"\x00",
    b"[1]",
]
TEXT_PAYLOADS += [
    b"7",
    b"+007",
    b"-0",
    b" 1",
    b"1\n",
    b"1.0",
    b"2147483647",
    b"2147483648",
    b"-2147483648",
]
ITERATOR_TYPES_WITHOUT_POSITION = ["TRIM_HORIZON", "LATEST", "SHARD_END"]
ITERATOR_TYPES_WITH_POSITION = [
    "AT_TIMESTAMP",
    "AT_SEQUENCE_NUMBER",
    *["AFTER_SEQUENCE_NUMBER"] * 5,
]


def write(data_dir: Path, seed: int) -> str:
    """Generate all fleet tables and write them to ``data_dir``."""
    rng = Random(seed)
    listing = [row for stream in LISTED_STREAMS for row in _random_lineage(rng, stream)]
    shards = {
        name: [row[1] for row in listing if row[0] == name] or [format_shard_id(0)]
        for name in STREAMS
    }
    consumers = [
        _random_consumer(rng, consumer_id, shards) for consumer_id in range(-2, 70)
    ]
    histories = [
        _random_batch_history(rng, consumer[0], shards[consumer[1]])
        for consumer in consumers
    ]
    return add_rows(
        data_dir,
        stream_catalog=CATALOG,
        shard_listing=listing,
        stream_records=_random_records(rng, shards),
        consumers=consumers[:-3],
        offset_log=[row for batches, _ in histories[2:] for row in batches],
        shard_commits=[row for _, commits in histories for row in commits],
        sink_rows=_random_sink_rows(rng),
        landed_records=_random_landed_records(rng),
        events=_random_user_events(rng),
        checkpoint_files=[
            row
            for consumer in consumers
            for row in _random_checkpoint_files(rng, consumer[0], shards[consumer[1]])
        ],
    )


def _random_timestamp(rng):
    return timestamp_at(
        days=rng.randrange(7),
        hours=rng.choice([0, 0, 5]),
        microseconds=rng.randint(-2, 2),
    )


def _key(rng):
    return rng.choice(
        [*PARTITION_KEYS, *(f"key-{rng.randrange(40)}" for _ in range(8))]
    )


def _random_lineage(rng, stream):
    shards = [{"parents": [None, None], "range": (0, 2**128 - 1), "open": True}]
    for _ in range(24 if stream == "wide" else rng.randint(3, 7)):
        open_shards = sorted(
            (shard["range"], shard_no)
            for shard_no, shard in enumerate(shards)
            if shard["open"]
        )
        start = rng.randrange(len(open_shards))
        parent_shards = open_shards[
            start : start + (1 if stream == "wide" else rng.randint(1, 2))
        ]
        low = parent_shards[0][0][0]
        high = parent_shards[-1][0][1]
        midpoint = (low + high) // 2
        parent_ids = [
            *(format_shard_id(shard_no) for _, shard_no in parent_shards),
            None,
        ][:2]
        if rng.random() < 0.1:
            parent_ids[1] = parent_ids[0]
        for hash_range in (
            [(low, midpoint), (midpoint + 1, high)]
            if len(parent_shards) == 1
            else [(low, high)]
        ):
            shards.append({"parents": parent_ids, "range": hash_range, "open": True})
        for _, shard_no in parent_shards:
            shards[shard_no]["open"] = False
    # Some shards have expired or are missing, and some closed shards are still listed as open.
    return [
        (
            stream,
            format_shard_id(shard_no),
            *shard["parents"],
            *map(str, shard["range"]),
            "0",
            ending_sequence_number,
        )
        for shard_no, shard in enumerate(shards)
        for ending_sequence_number in [
            None if shard["open"] or rng.random() < 0.12 else "9" * 129
        ]
        if rng.random() > 0.1
    ]


def _random_event(rng):
    minutes = rng.choice([0, 10, 15, 30, 40, 60, 70, 130, 400])
    fields = {
        "id": rng.choice([*"abcdAB\u00e9", "\U0001f600", "\uffee", "", 5]),
        "kind": rng.choice(
            [*["reading", "command", "ack"] * 3, "remove", "remove", "ACK", None]
        ),
        "ts": millis(timestamp_at(minutes=minutes)) + rng.choice([0, 0, 0, 1, -1]),
        "value": rng.choice([1, -2.5, 0.1, 1e3, 10**20, "3", None, True]),
        "n": rng.choice([rng.randint(-70, 200)] * 6 + [2**61, 2**63, 4.0, "4", None]),
        "ref": rng.choice([*"abcd", "", 1]),
        "more": {"id": [{"ts": "}"}]},
    }
    if rng.random() < 0.15:
        fields["ts"] = rng.choice(
            [0, -1, 253370764799999, 253370764800000, 1.0, "1", None]
        )
    sampled_fields = rng.sample(list(fields.items()), rng.choice([6, 7, 7, 7]))
    text = json.dumps(
        dict(sampled_fields),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    # One payload in five is intentionally malformed.
    malformed = [
        text[:-1],
        text + "x",
        text + "]",
        f"{text},{text}",
        f"[{text}]",
        "\ufeff" + text,
    ]
    return (rng.choice(malformed) if rng.random() < 0.2 else f" {text}\n").encode()


def _random_payload(rng):
    return _random_event(rng) if rng.random() < 0.5 else rng.choice(TEXT_PAYLOADS)


def _random_stored_data(rng):
    hash_key = b"%d" % rng.choice(
        [0, 2**127 - 1, 2**127, 2**128 - 1, rng.getrandbits(128)]
    )
    body_with_hash_key = (
        wire.encode_length_delimited_field(1, b"k")
        + wire.encode_length_delimited_field(2, hash_key)
        + wire.encode_sub_record(0, _random_payload(rng), 0)
    )
    keys = [_key(rng), _key(rng), "hot", rng.choice(["", "k" * 257])]
    return rng.choice(
        [
            *(_random_payload(rng) for _ in range(5)),
            wire.frame(
                *(
                    (rng.choice(keys), _random_payload(rng))
                    for _ in range(rng.randint(1, 5))
                )
            ),
            wire.wrap_in_envelope(body_with_hash_key),
            rng.choice(list(wire.VALID_FRAMES.values()))[0],
            rng.choice(list(wire.CORRUPT_FRAMES.values()))[0],
        ]
    )


def _random_records(rng, shards):
    rows = [
        (
            stream,
            shard_id,
            str(sequence_number),
            _key(rng),
            _random_timestamp(rng),
            _random_stored_data(rng),
        )
        for stream in STREAMS
        if stream != "idle"
        for shard_id in [*shards[stream], format_shard_id(99)]
        for sequence_number in rng.sample(
            SEQUENCE_NUMBERS, rng.choice([0, 1, 3, 8, 20, 45])
        )
    ]
    return rng.sample(rows, len(rows))


def _random_position(rng):
    iterator_type = rng.choice(
        ITERATOR_TYPES_WITHOUT_POSITION + ITERATOR_TYPES_WITH_POSITION
    )
    if iterator_type == "AT_TIMESTAMP":
        return iterator_type, str(
            rng.choice([millis(_random_timestamp(rng))] * 4 + [0, 10**30])
        )
    return iterator_type, (
        ""
        if iterator_type in ITERATOR_TYPES_WITHOUT_POSITION
        else rng.choice(["", "", "00"]) + str(rng.choice(SEQUENCE_NUMBERS))
    )


def _random_offset_json(rng, shard_ids):
    sections = [("metadata", {"batchId": rng.choice(["4", "-1"]), "streamName": "any"})]
    for shard_id in shard_ids:
        iterator_type, position = _random_position(rng)
        iterator_type = rng.choice([iterator_type, iterator_type.lower()])
        fields = {
            "iteratorPosition": position or "x",
            "iteratorType": iterator_type,
            "a": "",
        }
        sections.append((shard_id, fields))
    text = json.dumps(
        dict(rng.sample(sections, len(sections))), indent=rng.choice([None, 1])
    )
    # One offset in six is intentionally malformed.
    malformed = [
        None,
        "",
        "{}",
        text[:-1],
        text + "}",
        text.replace("metadata", "Metadata"),
    ]
    malformed += [
        text.replace('"any"', "7"),
        text.replace('"4"', '"4.0"'),
        text.replace("_", "-"),
    ]
    return rng.choice(malformed) if rng.random() < 1 / 6 else text


def _sample_shard_ids(rng, shard_ids):
    lost_shard_ids = [format_shard_id(99)] if rng.random() < 0.2 else []
    fraction = rng.choice([0.3, 0.7, 1.0])
    return [
        shard_id for shard_id in shard_ids if rng.random() < fraction
    ] + lost_shard_ids


def _random_consumer(rng, consumer_id, shards):
    stream = rng.choice(STREAMS)
    position_keywords = [
        None,
        " LATEST\n",
        "\x01earliest",
        "Trim_Horizon",
        "trim_horizon",
        "\u00a0latest",
    ]
    starting_position = rng.choice(
        position_keywords
        + [_random_offset_json(rng, _sample_shard_ids(rng, shards[stream]))] * 3
    )
    flags = [rng.choice([None, True, False, False]) for _ in range(2)]
    fetch_limit = rng.choice([None, -1, 0, 1, 3, 10, 2**63 - 1])
    return (
        consumer_id,
        stream,
        _random_timestamp(rng),
        starting_position,
        flags[0],
        fetch_limit,
        flags[1] or rng.choice([None, False]),
    )


def _random_batch_history(rng, consumer_id, shard_ids):
    batches, commits = [], []
    for batch_no in rng.choice([[], [0], [0, 1], [0, 1, 2], [0, 1, 2, 101, 102]]):
        batch_shard_ids = _sample_shard_ids(rng, shard_ids)
        finished_at = _random_timestamp(rng) if rng.random() < 0.8 else None
        batches.append(
            (
                consumer_id,
                batch_no,
                _random_offset_json(rng, batch_shard_ids),
                _random_timestamp(rng),
                finished_at,
            )
        )
        for shard_id in batch_shard_ids if rng.random() < 0.9 else []:
            for attempt in rng.choice([[0]] * 8 + [[2, 0], []]):
                commit = (
                    consumer_id,
                    batch_no,
                    shard_id,
                    attempt,
                    *_random_position(rng),
                    _random_timestamp(rng),
                )
                commits += [commit] * rng.choice([1, 1, 2])
    return batches, commits


def _random_checkpoint_files(rng, consumer_id, shard_ids):
    files = {"metadata": "{}", "offsets/.9.tmp": "", "offsets/007": "v1"}
    for batch_no in rng.choice([[], [0], [0, 1], [8, 9, 10], [9, 10, 11, 100]]):
        batch_shard_ids = _sample_shard_ids(rng, shard_ids)[:4]
        files[f"offsets/{batch_no}"] = (
            f"v1\n{{}}\n{' '.join((_random_offset_json(rng, batch_shard_ids) or '').split())}"
        )
        if rng.random() < 0.8:
            files[f"commits/{batch_no}"] = rng.choice(["v1\n{}", ""])
        for shard_id in batch_shard_ids:
            iterator_type, position = _random_position(rng)
            fields = {
                "shardId": shard_id,
                "iteratorType": iterator_type,
                "iteratorPosition": position,
            }
            commit_json = json.dumps(fields)
            # Some shard commit files are intentionally corrupt, misplaced or incomplete.
            content = rng.choice(
                [commit_json] * 30
                + ["", commit_json[:-1], commit_json.replace("shardId-", "other-")]
            )
            file_name = rng.choice([shard_id] * 20 + [f".{shard_id}.tmp"])
            files[f"sources/0/shard-commit/{batch_no}/{file_name}"] = content
    return [
        (consumer_id, path, content, _random_timestamp(rng))
        for path, content in files.items()
    ]


def _random_sink_rows(rng):
    rows = []
    for writer_id in range(8):
        for call_no in range(rng.randint(3, 9)):
            row_prefix = (
                writer_id,
                call_no,
                max(0, call_no - rng.randrange(3)),
                rng.choice(STREAMS),
            )
            edge_cases = [
                (None, b""),
                ("", None),
                ("k" * 257, b""),
                ("k", None),
                ("k", _random_stored_data(rng)),
            ]
            rows += [
                (*row_prefix, _key(rng), _random_stored_data(rng))
                for _ in range(rng.choice([1, 2, 9]))
            ]
            rows += [(*row_prefix, "hot", b"same")] * rng.choice([0, 0, 60])
            rows += [(*row_prefix, *rng.choice(edge_cases))] * (rng.random() < 0.3)
    for extra_bytes, stream in zip([0, 0, 1], LISTED_STREAMS):
        rows.append((9, len(rows), 0, stream, "hot", b"\x80" * (2**20 + extra_bytes)))
    return [(row_id, *row) for row_id, row in enumerate(rows, -20)]


def _random_landed_records(rng):
    rows = []
    for _ in range(400):
        stream_and_key, data = (
            rng.choice(STREAMS[:2]),
            rng.choice(PARTITION_KEYS),
        ), _random_event(rng)
        for _ in range(rng.choice([1, 1, 3])):
            arrival_time = timestamp_at(
                minutes=rng.choice([5, 70, 130]), microseconds=rng.randrange(2)
            )
            rows += [
                (
                    *stream_and_key,
                    rng.choice(["9", "10", "11"]),
                    arrival_time,
                    data,
                    rng.randrange(3),
                )
            ] * 2
    return rows + [
        ("orders", "hot", "9", timestamp_at(), data, 0) for data in TEXT_PAYLOADS
    ]


def _random_user_events(rng):
    values = [None, 0.1, 1e-300, float("nan"), float("-inf"), 1 / 3]
    texts = [None, "", " a ", '{"k": "\\"}', "\U0001f600\n\x00"]
    return [
        (
            rng.randrange(20),
            rng.choice(
                [
                    None,
                    _random_timestamp(rng),
                    timestamp_at(days=-30_000, microseconds=1),
                ]
            ),
            rng.choice([None, -1, 0, 7, 2**63 - 1]),
            rng.choice(texts),
            rng.choice(values),
            rng.choice(texts),
        )
        for _ in range(60)
    ] * 2

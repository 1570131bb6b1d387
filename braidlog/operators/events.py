"""Parse JSON events from payloads and aggregate them by event time.

Events can arrive days late or be redelivered at any time, and none may be dropped, so this module
uses no watermarks. Streaming state instead uses fine-grained keys (event, time slot or counter
block), which distributes a hot partition key across all tasks. :func:`merge_partial_sessions` and
:func:`find_counter_gaps` compute final results from that state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from braidlog.functions.clock import SECONDS_PER_HOUR, period_index, period_start
from braidlog.functions.numbers import to_sort_key
from braidlog.functions.payloads import decode_utf8
from braidlog.functions.strict_json import parse_json_fields
from braidlog.operators.columns import evaluate_once
from braidlog.operators.copies import deduplicate_rows
from braidlog.operators.ordering import max_before, with_running_aggregates
from braidlog.schemas import ARRIVAL

SENDER_KEY = ["stream_name", "partition_key"]
EVENT_FIELDS = ["event_id", "kind", "event_time", "value", "counter", "ref"]

# JSON field names and types, in the same order as EVENT_FIELDS.
_PAYLOAD_FIELDS = {
    "id": "string",
    "kind": "string",
    "ts": "bigint",
    "value": "double",
    "n": "bigint",
    "ref": "string",
}

# The last millisecond of the year 9998.
_MAX_EVENT_MILLIS = 253_370_764_799_999
_BLOCK_BITS = 6


def with_event_fields(df: DataFrame) -> DataFrame:
    """Add the event fields parsed from ``data`` and an ``is_event`` flag marking them as valid.

    An event is one JSON object with the strings ``id`` and ``kind`` and the timestamp ``ts`` in
    epoch milliseconds. An optional field of the wrong type is treated as missing.
    """
    parsed = parse_json_fields(decode_utf8(F.col("data")), _PAYLOAD_FIELDS)
    event_cols = [
        F.col("_json")[key].alias(name)
        for key, name in zip(_PAYLOAD_FIELDS, EVENT_FIELDS)
    ]
    millis = F.col("event_time")
    event_time = F.timestamp_millis(
        F.when(millis.between(0, _MAX_EVENT_MILLIS), millis)
    )
    has_required_fields = (
        F.isnotnull("event_id") & F.isnotnull("kind") & event_time.isNotNull()
    )
    return (
        evaluate_once(df, "_json", parsed)
        .select(*df.columns, *event_cols)
        .withColumns({"event_time": event_time, "is_event": has_required_fields})
    )


def parse_events(df: DataFrame) -> DataFrame:
    """Parse the event fields and keep only rows that contain a valid event."""
    return with_event_fields(df).where("is_event").drop("is_event")


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select the given event columns and drop replayed and resent events.

    Duplicates are identified by ``digest``, so the state stores 32 bytes instead of each payload.
    """
    return deduplicate_rows(
        events.select(*SENDER_KEY, _payload_digest(), *columns), [*SENDER_KEY, "digest"]
    )


def drop_replays(df: DataFrame) -> DataFrame:
    """Drop redelivered rows, also comparing key and data as sub-records share a sequence number."""
    key_cols = [*SENDER_KEY, "sequence_number", ARRIVAL]
    hashed = df.select(*key_cols, "data", _payload_digest())
    return deduplicate_rows(hashed, [*key_cols, "digest"]).drop("digest")


def aggregate_sender_totals(events: DataFrame, is_archived: bool) -> DataFrame:
    """Aggregate deduplicated events per sender: archived or live count, time range and value sum."""
    return events.groupBy(SENDER_KEY).agg(
        F.count_if(F.lit(is_archived)).alias("archived_events"),
        F.count_if(F.lit(not is_archived)).alias("live_events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.sum("value").alias("value_sum"),
    )


def merge_archived_totals(live: DataFrame, archived: DataFrame) -> DataFrame:
    """Merge archived totals into each live sender's :func:`aggregate_sender_totals` result."""
    joined = live.join(
        archived.select(*SENDER_KEY, F.struct("*").alias("seed")), SENDER_KEY, "left"
    )
    live_sum = F.col("value_sum")
    archived_sum = F.col("seed.value_sum")
    return joined.select(
        *SENDER_KEY,
        F.zeroifnull("seed.archived_events").alias("archived_events"),
        "live_events",
        F.least("first_event_time", "seed.first_event_time").alias("first_event_time"),
        F.greatest("last_event_time", "seed.last_event_time").alias("last_event_time"),
        F.coalesce(live_sum + archived_sum, live_sum, archived_sum).alias("value_sum"),
    )


def get_earliest_events(events: DataFrame) -> DataFrame:
    """Return the earliest record and the count of distinct sequence numbers for each event id."""
    event_key = ["stream_name", "event_id"]
    record = F.struct(
        ARRIVAL,
        to_sort_key("sequence_number"),
        "partition_key",
        "data",
        "sequence_number",
    )
    records = events.select(*event_key, record.alias("copy"))
    sends = events.select(*event_key, F.col("sequence_number").alias("send"))
    sends = deduplicate_rows(sends, sends.columns)
    earliest = F.min("copy")
    return (
        records.unionByName(sends, allowMissingColumns=True)
        .groupBy(event_key)
        .agg(
            *(
                earliest[c].alias(c)
                for c in ("partition_key", "sequence_number", ARRIVAL, "data")
            ),
            F.count("send").alias("sends"),
        )
    )


def aggregate_sliding_readings(
    events: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Compute statistics for each stream's readings over sliding windows."""
    readings = events.where((F.col("kind") == "reading") & F.isnotnull("value"))
    window = F.window("event_time", window_duration, slide_duration)
    return (
        deduplicate_events(readings, "event_time", "value")
        .groupBy("stream_name", window["start"].alias("window_start"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def build_partial_sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate events by sender and ``slot``; a slot is one gap long, so it never spans sessions."""
    return (
        deduplicate_events(events, "event_time")
        .groupBy(*SENDER_KEY, period_index("event_time", gap_seconds).alias("slot"))
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("events"),
        )
    )


def merge_partial_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge adjacent partial sessions. Even a high-volume sender has only one row per slot."""
    sender_window = Window.partitionBy(SENDER_KEY).orderBy("slot")
    idle_millis = F.unix_millis("first") - F.unix_millis(
        F.lag("last").over(sender_window)
    )
    return (
        partial_sessions.withColumn("opens", idle_millis > gap_seconds * 1000)
        .withColumn("session_no", F.count_if("opens").over(sender_window))
        .groupBy(*SENDER_KEY, "session_no")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("session_no")
    )


def is_late(grace_seconds: int) -> Column:
    """Check whether the event arrived more than the grace period after the end of its hour."""
    deadline = (
        period_index("event_time", SECONDS_PER_HOUR) + 1
    ) * SECONDS_PER_HOUR + grace_seconds
    return F.col(ARRIVAL) > F.timestamp_seconds(deadline)


def get_first_arrivals(events: DataFrame, grace_seconds: int) -> DataFrame:
    """Return each distinct event's earliest arrival, keeping ``data`` only if a delivery was late."""
    late_data = F.when(is_late(grace_seconds), F.col("data"))
    return events.groupBy(*SENDER_KEY, _payload_digest(), "event_time").agg(
        F.min(ARRIVAL).alias(ARRIVAL), F.max(late_data).alias("data")
    )


def count_events_by_lateness(
    distinct_events: DataFrame, grace_seconds: int
) -> DataFrame:
    """Count on-time and late events per stream and hour."""
    late = is_late(grace_seconds)
    hour = period_start("event_time", SECONDS_PER_HOUR).alias("window_start")
    return distinct_events.groupBy("stream_name", hour).agg(
        F.count_if(~late).alias("on_time_events"), F.count_if(late).alias("late_events")
    )


def filter_commands(events: DataFrame) -> DataFrame:
    """Select the commands from deduplicated events."""
    return events.where(F.col("kind") == "command").select(
        *SENDER_KEY,
        "digest",
        F.col("event_id").alias("command_id"),
        F.col("event_time").alias("command_time"),
    )


def match_acknowledgements(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Pair each command's ``digest`` with every matching ack within the timeout.

    A matching ack falls in the command's time slot or the next. Including the slot in the join key
    avoids a Cartesian product when a sender reuses one id for all its commands.
    """
    slot = period_index("command_time", timeout_seconds)
    commands = filter_commands(events).withColumn(
        "slot", F.explode(F.array(slot, slot + 1))
    )
    acks = events.where(F.col("kind") == "ack").select(
        *SENDER_KEY,
        F.col("ref").alias("command_id"),
        period_index("event_time", timeout_seconds).alias("slot"),
        F.col("event_id").alias("ack_id"),
        F.col("event_time").alias("ack_time"),
    )
    delay = F.unix_millis("ack_time") - F.unix_millis("command_time")
    return (
        commands.join(acks, [*SENDER_KEY, "command_id", "slot"])
        .where(delay.between(0, timeout_seconds * 1000))
        .select(*SENDER_KEY, "digest", "ack_id", delay.alias("delay_millis"))
    )


def build_counter_bitmaps(events: DataFrame) -> DataFrame:
    """Encode each sender's observed counter values as one 64-bit bitmap per ``block`` of 64."""
    counter = F.col("counter")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(counter, 64).cast("int")
    )
    return (
        events.where(counter.isNotNull())
        .groupBy(*SENDER_KEY, F.shiftright(counter, _BLOCK_BITS).alias("block"))
        .agg(F.bit_or(bit_mask).alias("seen"))
    )


def find_counter_gaps(bitmaps: DataFrame) -> DataFrame:
    """Return the ranges of missing counter values between each sender's observed values."""
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.bit_get("seen", bit) == 1
    )
    values = F.transform(set_bits, lambda bit: F.shiftleft("block", _BLOCK_BITS) + bit)
    bitmaps = bitmaps.withColumn("values", values)
    bitmaps = with_running_aggregates(
        bitmaps, SENDER_KEY, ["block"], before=max_before(F.array_max("values"))
    )
    adjacent_pairs = F.arrays_zip(
        F.array_prepend("values", F.col("before")).alias("lower"),
        F.col("values").alias("upper"),
    )
    gap_start = F.try_add("lower", F.lit(1))
    gap_end = F.try_subtract("upper", F.lit(1))
    return (
        bitmaps.select(*SENDER_KEY, F.inline(adjacent_pairs))
        .where(gap_start <= gap_end)
        .select(
            *SENDER_KEY,
            gap_start.alias("missing_from"),
            gap_end.alias("missing_to"),
            F.try_subtract("upper", gap_start).alias("missing_count"),
        )
    )


def _payload_digest() -> Column:
    return F.unhex(F.sha2("data", 256)).alias("digest")

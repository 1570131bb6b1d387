"""Streaming jobs for the landed archive, which has at-least-once, out-of-order delivery.

Results are independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from braidlog.functions.clock import SECONDS_PER_MINUTE
from braidlog.operators import events
from braidlog.operators.events import SENDER_KEY
from braidlog.plans.fleet import Fleet
from braidlog.sources.scratch import resolve_work_folder
from braidlog.sources.tables import BatchTable, KeyedTable
from braidlog.streaming.running import (
    append_rows,
    catch_up,
    run_foreach_batch,
    upsert_rows,
)


def replay_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append deduplicated rows to ``cleaned``, regardless of how late duplicates arrive."""
    deduplicated = events.drop_replays(Fleet(spark, data_dir).stream("landed_records"))
    return append_rows(deduplicated, resolve_work_folder(spark, work_dir), "cleaned")


def stream_dedup_resends(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the earliest copy of each event id into ``events``, with its send count."""
    earliest = events.get_earliest_events(_read_event_stream(spark, data_dir))
    return upsert_rows(
        earliest,
        resolve_work_folder(spark, work_dir),
        "events",
        ["stream_name", "event_id"],
    )


def stream_sliding_readings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Aggregate each stream's readings over sliding event-time windows into ``windows``."""
    windows = events.aggregate_sliding_readings(
        _read_event_stream(spark, data_dir), length, slide
    )
    key_cols = ["stream_name", "window_start"]
    return upsert_rows(
        windows, resolve_work_folder(spark, work_dir), "windows", key_cols
    )


def stream_key_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each key's events, ending a session after a gap longer than ``gap_minutes``.

    A late event can merge two sessions.
    """
    gap_seconds = gap_minutes * SECONDS_PER_MINUTE
    partial_sessions = events.build_partial_sessions(
        _read_event_stream(spark, data_dir), gap_seconds
    )
    stored = upsert_rows(
        partial_sessions,
        resolve_work_folder(spark, work_dir),
        "pieces",
        [*SENDER_KEY, "slot"],
    )
    return events.merge_partial_sessions(stored, gap_seconds)


def stream_late_event_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    grace_minutes: int = 10,
) -> DataFrame:
    """Count on-time and late events per hour, and write the late events to the ``late`` table.

    Each run overwrites that table, because reading a duplicate with an earlier arrival time can
    reclassify an event as on time.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    grace_seconds = grace_minutes * SECONDS_PER_MINUTE
    arrivals = events.get_first_arrivals(
        _read_event_stream(spark, data_dir), grace_seconds
    )
    deduplicated = upsert_rows(
        arrivals, work_folder, "arrivals", [*SENDER_KEY, "digest"]
    )
    late_events = deduplicated.where(events.is_late(grace_seconds)).drop("digest")
    BatchTable(work_folder / "late", late_events.schema).replace(late_events)
    return events.count_events_by_lateness(deduplicated, grace_seconds)


def stream_command_ack_join(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    within_minutes: int = 10,
) -> DataFrame:
    """Left-join each command to its acks within ``within_minutes``; nulls mean no match yet.

    One query appends deduplicated commands and acks to a table. A second joins them incrementally,
    regardless of which side arrives first.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    commands_and_acks = _read_event_stream(spark, data_dir).where(
        F.col("kind").isin("command", "ack")
    )
    deduplicated = events.deduplicate_events(
        commands_and_acks, "kind", "event_id", "event_time", "ref"
    )
    messages = append_rows(deduplicated, work_folder / "collect", "messages")
    message_stream = (work_folder / "collect" / "messages").stream(messages.schema)
    acks = events.match_acknowledgements(
        message_stream, within_minutes * SECONDS_PER_MINUTE
    )
    acks = append_rows(acks, work_folder / "match", "answers")
    return (
        events.filter_commands(messages)
        .join(acks, [*SENDER_KEY, "digest"], "left")
        .drop("digest")
    )


def stream_counter_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect missing messages from gaps in each sender's counter; late arrivals can fill a gap."""
    bitmaps = events.build_counter_bitmaps(_read_event_stream(spark, data_dir))
    stored = upsert_rows(
        bitmaps, resolve_work_folder(spark, work_dir), "blocks", [*SENDER_KEY, "block"]
    )
    return events.find_counter_gaps(stored)


def stream_upsert_latest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert each key's latest event into ``latest``, and return the rows that are not deleted.

    Deletes stay in the table as tombstones, so an older event cannot restore a deleted key.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    records = Fleet(spark, data_dir).stream_in_batches("landed_records", batches)
    changes = events.parse_events(records).select(
        *SENDER_KEY, "event_id", "kind", "event_time", "value", "data"
    )
    table = KeyedTable(
        work_folder / "latest",
        changes.schema,
        SENDER_KEY,
        ["event_time", "event_id", "data"],
    )
    run_foreach_batch(changes, table.merge, work_folder)
    return table.read().where(F.col("kind") != "remove").drop("data")


def stream_backfill_handover(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill each key's ``totals`` from the archive, then update them from the live streams.

    The archive is read only on the first run. Its event digests are kept in ``archived``, so each
    event is counted once, regardless of how late the live streams redeliver it.
    """
    fleet = Fleet(spark, data_dir)
    work_folder = resolve_work_folder(spark, work_dir)

    def parse_and_deduplicate(table_name: str, records: DataFrame) -> DataFrame:
        parsed = events.parse_events(
            fleet.on_all_cores(table_name, records.select(*SENDER_KEY, "data"))
        )
        return events.deduplicate_events(parsed, "event_time", "value")

    archived_events = (work_folder / "archived").write_once(
        lambda: parse_and_deduplicate("landed_records", fleet.read("landed_records"))
    )
    archived_totals = (work_folder / "seed").write_once(
        lambda: events.aggregate_sender_totals(archived_events, is_archived=True)
    )
    totals_table = KeyedTable(
        work_folder / "totals", archived_totals.schema, SENDER_KEY
    )
    if not totals_table.exists():
        totals_table.merge(archived_totals, 0)

    def upsert_totals(batch_df: DataFrame, batch_no: int) -> None:
        totals_table.merge(
            events.merge_archived_totals(batch_df, archived_totals), batch_no + 1
        )

    live_events = parse_and_deduplicate("stream_records", fleet.record_stream())
    new_events = live_events.join(archived_events, [*SENDER_KEY, "digest"], "left_anti")
    live_totals = events.aggregate_sender_totals(new_events, is_archived=False)
    catch_up(
        live_totals.writeStream.outputMode("update").foreachBatch(upsert_totals),
        work_folder,
    )
    return totals_table.read()


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    fleet = Fleet(spark, data_dir)
    return events.parse_events(
        fleet.on_all_cores("landed_records", fleet.stream("landed_records"))
    )

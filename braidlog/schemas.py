"""Schemas and column lists for the tables that the library reads and writes."""

SHARD = ["stream_name", "shard_id"]
CONSUMER_SHARD = ["consumer_id", "shard_id"]
CONSUMER_BATCH = ["consumer_id", "batch_no"]
POSITION = ["iterator_type", "iterator_position"]
ARRIVAL = "approximate_arrival_timestamp"
USER_RECORD = [
    "shard_id",
    "sequence_number",
    "sub_sequence",
    "partition_key",
    ARRIVAL,
    "data",
]
STORED_RECORD = [*SHARD, "sequence_number", "partition_key", ARRIVAL, "data"]

RECORDS = """
    stream_name string, shard_id string, sequence_number string, partition_key string,
    approximate_arrival_timestamp timestamp, data binary"""

USER_RECORDS = """
    shard_id string, sequence_number string, sub_sequence int, partition_key string,
    approximate_arrival_timestamp timestamp, data binary"""

LISTING = """
    stream_name string, shard_id string, parent_shard_id string, adjacent_parent_shard_id string,
    starting_hash_key string, ending_hash_key string,
    starting_sequence_number string, ending_sequence_number string"""

CATALOG = "stream_name string, team string, payload_format string, retention_hours int"

CONSUMERS = """
    consumer_id bigint, stream_name string, started_at timestamp, starting_position string,
    fail_on_data_loss boolean, max_fetch_records_per_shard bigint, avoid_empty_batches boolean"""

OFFSET_LOG = """
    consumer_id bigint, batch_no bigint, offset_json string,
    planned_at timestamp, finished_at timestamp"""

COMMITS = """
    consumer_id bigint, batch_no bigint, shard_id string, attempt int,
    iterator_type string, iterator_position string, written_at timestamp"""

CHECKPOINT_FILES = (
    "consumer_id bigint, path string, content string, modified_at timestamp"
)

SINK_ROWS = """
    row_id bigint, writer_id bigint, call_no bigint, batch_no bigint,
    stream_name string, partition_key string, data binary"""

REJECTED_ROWS = "stream_name string, partition_key string, data binary, reason string"

LANDED_RECORDS = """
    stream_name string, partition_key string, sequence_number string,
    approximate_arrival_timestamp timestamp, data binary, batch_no bigint"""

# Files may store ``ts`` without a time zone; reading it as ``timestamp`` interprets it as UTC.
USER_EVENTS = """
    event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"""

SELECT data, stream_name, partition_key, sequence_number, approximate_arrival_timestamp
FROM user_records

-- Where each consumer without a bad start begins in each shard that is listed or has records.
SELECT consumer_id, consumer.stream_name, shard_id, start_kind, name IS NOT NULL AS from_map,
    coalesce(iterator_type, if(start_kind = 'oldest', 'TRIM_HORIZON', 'AT_TIMESTAMP'))
        AS iterator_type,
    coalesce(iterator_position, if(start_kind = 'oldest', '', (epoch_us(started_at) // 1000)::TEXT))
        AS iterator_position
FROM started_consumers consumer
JOIN (
    SELECT stream_name, shard_id FROM shard_listing
    UNION
    SELECT stream_name, shard_id FROM stream_records
) USING (stream_name)
LEFT JOIN offset_sections ON text = starting_position AND name = shard_id
WHERE start_kind IS NOT NULL

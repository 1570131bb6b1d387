-- The position at which each batch with a valid offset text starts in each shard.
SELECT consumer_id, offset_log.batch_no, name AS shard_id, iterator_type, iterator_position
FROM offset_log
JOIN offset_sections ON text = offset_json AND name <> 'metadata'

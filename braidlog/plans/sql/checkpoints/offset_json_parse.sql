SELECT consumer_id, batch_no, shard_id, is_valid, offset_stream_name AS stream_name,
    offset_batch_no, iterator_type, iterator_position
FROM logged_batches LEFT JOIN logged_starts USING (consumer_id, batch_no)

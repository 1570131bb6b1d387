-- The stored records between the start and the end of every logged batch.
SELECT consumer_id, batch_no, admitted.* EXCLUDE (iterator_type, iterator_position)
FROM logged_starts
JOIN consumers USING (consumer_id)
JOIN admitted_records admitted USING (stream_name, shard_id, iterator_type, iterator_position)
JOIN commit_entries ended USING (consumer_id, batch_no, shard_id)
WHERE CASE ended.iterator_type
    WHEN 'SHARD_END' THEN true
    WHEN 'AFTER_SEQUENCE_NUMBER' THEN number <= ended.iterator_position::BIGNUM END

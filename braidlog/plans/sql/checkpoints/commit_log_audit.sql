WITH previous AS (
    SELECT consumer_id, batch_no + 1 AS batch_no, shard_id,
        iterator_type AS type_before, iterator_position AS position_before
    FROM commit_entries
)
SELECT consumer_id, batch_no, shard_id, 'moved_back' AS finding
FROM commit_entries JOIN previous USING (consumer_id, batch_no, shard_id)
WHERE CASE WHEN iterator_type = 'AFTER_SEQUENCE_NUMBER' AND type_before = iterator_type
    THEN iterator_position::BIGNUM < position_before::BIGNUM END
UNION ALL
SELECT consumer_id, batch_no, shard_id, 'start_mismatch'
FROM logged_starts JOIN previous USING (consumer_id, batch_no, shard_id)
WHERE iterator_type <> type_before OR iterator_position <> position_before
UNION ALL
SELECT consumer_id, batch_no, shard_id, 'missing_entry'
FROM logged_starts
JOIN offset_log USING (consumer_id, batch_no)
ANTI JOIN commit_entries USING (consumer_id, batch_no, shard_id)
WHERE finished_at IS NOT NULL AND iterator_type <> 'SHARD_END'
UNION ALL
SELECT consumer_id, batch_no, NULL, 'bad_offset' FROM logged_batches WHERE NOT is_valid

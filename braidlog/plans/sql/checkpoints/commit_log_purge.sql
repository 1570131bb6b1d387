SELECT consumer_id, batch_no, shard_id, iterator_type, iterator_position
FROM commit_entries
LEFT JOIN (SELECT consumer_id, max(batch_no) - 100 AS threshold FROM offset_log GROUP BY ALL)
    USING (consumer_id)
WHERE threshold IS NULL OR batch_no >= threshold

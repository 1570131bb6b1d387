SELECT consumer_id, shard_id, batch_no,
    (row_number() OVER (PARTITION BY consumer_id ORDER BY shard_id) - 1)::INT AS read_index,
    iterator_type, iterator_position
FROM logged_starts
JOIN (SELECT consumer_id, max(batch_no) AS batch_no FROM offset_log GROUP BY ALL)
    USING (consumer_id, batch_no)
WHERE iterator_type <> 'SHARD_END'

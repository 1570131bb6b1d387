SELECT consumer_id, reason <> 'idle' AS start_batch, reason
FROM (
    SELECT consumer_id, CASE
        WHEN NOT avoid_empty_batches THEN 'avoidance_off'
        WHEN consumer_id NOT IN (SELECT consumer_id FROM last_finished) THEN 'first_batch'
        WHEN consumer_id IN (
            SELECT consumer_id FROM consumer_entries WHERE iterator_type = 'SHARD_END'
        ) THEN 'shard_end'
        WHEN consumer_id IN (SELECT consumer_id FROM new_shards) THEN 'new_shards'
        WHEN consumer_id IN (SELECT consumer_id FROM shards_lost) THEN 'lost_shards'
        WHEN consumer_id IN (SELECT consumer_id FROM shards_with_new_data) THEN 'new_data'
        ELSE 'idle' END AS reason
    FROM consumers ANTI JOIN broken_consumers USING (consumer_id)
)

SELECT consumer_id, batch_no, count(DISTINCT shard_id) AS shards, count(number) AS records,
    coalesce(sum(bytes), 0)::BIGINT AS data_bytes,
    floor((epoch_us(finished_at) - epoch_us(min(arrival))) / 1000)::BIGINT AS max_wait_millis
FROM logged_batches LEFT JOIN covered_records USING (consumer_id, batch_no)
WHERE is_valid AND finished_at IS NOT NULL
GROUP BY consumer_id, batch_no, finished_at

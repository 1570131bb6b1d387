WITH last_batches AS (
    SELECT * FROM logged_batches QUALIFY batch_no = max(batch_no) OVER (PARTITION BY consumer_id)
), planned AS (
    SELECT consumer_id, batch_no, count(*) FILTER (iterator_type <> 'SHARD_END') AS at_start
    FROM logged_starts
    GROUP BY ALL
), ended AS (
    SELECT consumer_id, batch_no, count(*) FILTER (iterator_type <> 'SHARD_END') AS at_end
    FROM commit_entries
    GROUP BY ALL
)
SELECT consumer_id,
    CASE WHEN start_kind IS NULL THEN 'fail_bad_start'
        WHEN batch_no IS NULL THEN 'fresh'
        WHEN NOT is_valid THEN 'fail_bad_offset'
        WHEN finished_at IS NULL THEN 'replay'
        WHEN at_end IS NULL THEN 'fail_missing_commits'
        ELSE 'continue' END AS action,
    CASE action WHEN 'fresh' THEN 0 WHEN 'replay' THEN batch_no
        WHEN 'continue' THEN batch_no + 1 END AS next_batch_no,
    CASE action WHEN 'replay' THEN coalesce(at_start, 0)
        WHEN 'continue' THEN at_end END AS active_shards
FROM started_consumers
LEFT JOIN last_batches USING (consumer_id)
LEFT JOIN planned USING (consumer_id, batch_no)
LEFT JOIN ended USING (consumer_id, batch_no)

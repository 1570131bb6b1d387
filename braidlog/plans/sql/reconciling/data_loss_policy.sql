SELECT consumer_id, stream_name,
    CASE WHEN bool_and(is_listed) THEN 'ok' WHEN fails_on_loss THEN 'fail'
        ELSE 'warn' END AS action,
    count(*) FILTER (NOT is_listed) AS lost_shards, count(*) FILTER (is_listed) AS kept_shards
FROM consumer_entries JOIN started_consumers USING (consumer_id, stream_name)
GROUP BY consumer_id, stream_name, fails_on_loss

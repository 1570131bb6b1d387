WITH fetches AS (
    SELECT consumer_id, shard_id, count(*) FILTER (place <= cap) AS fetched,
        max(number) FILTER (place <= cap) AS highest, bool_or(place > cap) AS has_more
    FROM (
        SELECT *, row_number() OVER (PARTITION BY consumer_id, shard_id ORDER BY number) AS place
        FROM backlog_records
    )
    JOIN started_consumers USING (consumer_id)
    GROUP BY ALL
), ends AS (
    SELECT *, ending_sequence_number IS NOT NULL AND has_more IS NOT TRUE AS drained
    FROM reconcile_shards
    JOIN consumers USING (consumer_id)
    ANTI JOIN stopped_by_loss USING (consumer_id)
    LEFT JOIN shard_listing USING (stream_name, shard_id)
    LEFT JOIN fetches USING (consumer_id, shard_id)
    LEFT JOIN last_finished USING (consumer_id)
)
SELECT consumer_id, shard_id, coalesce(batch_no + 1, 0) AS batch_no,
    coalesce(fetched, 0) AS records,
    CASE WHEN drained THEN 'SHARD_END' WHEN fetched > 0 THEN 'AFTER_SEQUENCE_NUMBER'
        ELSE iterator_type END AS iterator_type,
    if(drained, '', coalesce(highest::TEXT, iterator_position)) AS iterator_position
FROM ends

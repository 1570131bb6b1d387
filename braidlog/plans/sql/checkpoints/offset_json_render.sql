SELECT consumer_id,
    printf('{"metadata":{"batchId":"%d","streamName":"%s"},%s}', batch_no, stream_name, string_agg(
        printf('"%s":{"iteratorPosition":"%s","iteratorType":"%s"}',
            shard_id, iterator_position, iterator_type),
        ',' ORDER BY shard_id)) AS offset_json
FROM consumer_entries
GROUP BY consumer_id, batch_no, stream_name

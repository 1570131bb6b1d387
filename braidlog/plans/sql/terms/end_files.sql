-- Every end file, with its position if it is readable.
WITH parsed AS MATERIALIZED (
    SELECT *, try_cast(content AS JSON) AS body FROM batch_files WHERE kind = 'shard-commit'
)
SELECT consumer_id, batch_no, file_name AS shard_id,
    upper(body ->> '$.iteratorType') AS iterator_type,
    CASE WHEN (body ->> '$.shardId') IS DISTINCT FROM file_name THEN NULL
        WHEN json_type(body, '$.iteratorPosition') IS DISTINCT FROM 'VARCHAR' THEN NULL
        WHEN iterator_type IN ('TRIM_HORIZON', 'LATEST', 'SHARD_END') THEN ''
        WHEN iterator_type IN ('AT_TIMESTAMP', 'AT_SEQUENCE_NUMBER', 'AFTER_SEQUENCE_NUMBER')
            AND regexp_full_match(body ->> '$.iteratorPosition', '[0-9]+')
            THEN body ->> '$.iteratorPosition' END AS iterator_position
FROM parsed

-- The sections of every valid offset text: one for its metadata and one per shard.
WITH texts AS MATERIALIZED (
    SELECT text, try_cast(regexp_replace(text, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS JSON) AS body
    FROM (
        SELECT offset_json AS text FROM offset_log
        UNION SELECT starting_position FROM consumers
        UNION SELECT string_split(content, chr(10))[3] FROM checkpoint_files
    )
), sections AS (
    SELECT text, part.key AS name, part.value AS fields,
        upper(fields ->> '$.iteratorType') AS iterator_type,
        fields ->> '$.iteratorPosition' AS written,
        fields ->> '$.streamName' AS stream_name,
        CASE WHEN regexp_full_match(fields ->> '$.batchId', '[+-]?[0-9]+')
            THEN try_cast(fields ->> '$.batchId' AS BIGINT) END AS batch_no,
        CASE WHEN iterator_type IN ('TRIM_HORIZON', 'LATEST', 'SHARD_END') THEN written[:0]
            WHEN iterator_type IN ('AT_TIMESTAMP', 'AT_SEQUENCE_NUMBER', 'AFTER_SEQUENCE_NUMBER')
                AND regexp_full_match(written, '[0-9]+') THEN written END AS iterator_position
    FROM texts, json_each(body) part
    WHERE json_type(body) = 'OBJECT'
)
SELECT text, name, stream_name, batch_no, iterator_type, iterator_position
FROM sections
WINDOW whole AS (PARTITION BY text)
QUALIFY bool_or(name = 'metadata') OVER whole
    AND count(*) OVER whole = count(DISTINCT name) OVER whole
    AND bool_and(
        list_distinct(json_type(fields, '$.*')) = ['VARCHAR']
        AND if(name = 'metadata', stream_name || batch_no, iterator_position) IS NOT NULL
    ) OVER whole

-- The sub-records of every frame, sound or not; fault_rank says what is wrong with each.
WITH tables AS (
    SELECT stream_name, shard_id, sequence_number,
        list(content ORDER BY place) FILTER (tag = 10) AS keys,
        list(content ORDER BY place) FILTER (tag = 18) AS hash_keys
    FROM frame_fields
    WHERE sub_at = 0
    GROUP BY ALL
), messages AS (
    SELECT stream_name, shard_id, sequence_number, if(sub_at = 0, place, sub_at) AS at_place,
        arg_max(number, place) FILTER (sub_at > 0 AND tag = 8) AS key_index,
        arg_max(number, place) FILTER (sub_at > 0 AND tag = 16) AS hash_key_index,
        arg_max(content, place) FILTER (sub_at > 0 AND tag = 26) AS payload
    FROM frame_fields
    WHERE sub_at > 0 OR tag = 26
    GROUP BY ALL
), resolved AS (
    SELECT messages.*,
        unhex(keys[try_cast(key_index + 1 AS INT)]) AS key,
        unhex(hash_keys[try_cast(hash_key_index + 1 AS INT)])::VARCHAR AS explicit_text
    FROM messages JOIN tables USING (stream_name, shard_id, sequence_number)
)
SELECT stream_name, shard_id, sequence_number,
    (row_number() OVER (PARTITION BY stream_name, shard_id, sequence_number ORDER BY at_place)
        - 1)::INT AS sub_sequence,
    try(decode(key)) AS partition_key,
    unhex(payload) AS data,
    CASE WHEN regexp_full_match(explicit_text, '[0-9]+')
        THEN try_cast(explicit_text AS UHUGEINT) END AS explicit_hash_key,
    CASE WHEN key_index IS NULL OR payload IS NULL THEN 1
        WHEN key IS NULL OR (hash_key_index IS NOT NULL AND explicit_text IS NULL) THEN 2
        WHEN explicit_text IS NOT NULL AND explicit_hash_key IS NULL THEN 3 END AS fault_rank
FROM resolved

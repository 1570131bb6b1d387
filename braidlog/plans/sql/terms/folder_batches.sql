-- Every planned batch of a checkpoint folder, with the state that it is in.
WITH plans AS (
    SELECT consumer_id, batch_no, string_split(content, chr(10))[3] AS text
    FROM batch_files WHERE kind = 'offsets'
), committed AS (
    SELECT consumer_id, batch_no, true AS is_committed FROM batch_files WHERE kind = 'commits'
), ended AS (
    SELECT consumer_id, batch_no, list(shard_id) AS ended_shards,
        bool_and(iterator_position IS NOT NULL) AS readable
    FROM end_files GROUP BY ALL
), wanted AS (
    SELECT text, true AS is_valid,
        coalesce(list(name) FILTER (name <> 'metadata' AND iterator_type <> 'SHARD_END'), []) AS shards
    FROM offset_sections GROUP BY text
)
SELECT consumer_id, batch_no, text, is_committed IS TRUE AS has_commit, is_valid IS TRUE AS has_plan,
    (is_committed AND readable AND list_has_all(ended_shards, shards)) IS TRUE AS is_intact,
    readable IS TRUE AS has_ends
FROM plans
LEFT JOIN committed USING (consumer_id, batch_no)
LEFT JOIN ended USING (consumer_id, batch_no)
LEFT JOIN wanted USING (text)

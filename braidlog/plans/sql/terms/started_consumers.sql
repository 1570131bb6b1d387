-- The consumers with their defaults filled in; start_kind is null for a bad start.
SELECT *,
    greatest(coalesce(max_fetch_records_per_shard, 100000), 1) AS cap,
    coalesce(fail_on_data_loss, true) AS fails_on_loss,
    lower(regexp_replace(starting_position, '^[\x00- ]+|[\x00- ]+$', '', 'g')) AS word,
    CASE WHEN word IS NULL OR word = 'latest' THEN 'latest'
        WHEN word IN ('trim_horizon', 'earliest') THEN 'oldest'
        WHEN starting_position IN (SELECT text FROM offset_sections) THEN 'map' END AS start_kind
FROM consumers

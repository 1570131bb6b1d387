WITH verdicts AS (
    SELECT consumer_id, max(batch_no) AS last_planned,
        max(batch_no) FILTER (is_intact) AS last_intact,
        CASE WHEN arg_max(is_intact OR (has_plan AND NOT has_commit), batch_no) THEN 'ok'
            WHEN last_intact IS NULL THEN 'beyond_repair' ELSE 'rolled_back' END AS verdict
    FROM folder_batches GROUP BY consumer_id
), judged AS (
    SELECT *, (verdict = 'rolled_back' AND batch_no > last_intact) IS TRUE AS goes
    FROM checkpoint_files
    LEFT JOIN batch_files USING (consumer_id, path)
    LEFT JOIN verdicts USING (consumer_id)
)
SELECT consumer_id, coalesce(verdict, 'ok') AS action,
    if(verdict = 'rolled_back', last_intact, last_planned) AS last_batch_no,
    coalesce(list(path ORDER BY path) FILTER (goes), []) AS removed_paths,
    count(*) FILTER (NOT goes) AS kept_files
FROM judged
GROUP BY ALL

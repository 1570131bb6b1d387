-- The checkpoint files that belong to a batch.
SELECT *, regexp_extract(path, '(offsets|commits|shard-commit)/([0-9]+)', 1) AS kind,
    regexp_extract(path, '(offsets|commits|shard-commit)/([0-9]+)', 2)::BIGINT AS batch_no,
    string_split(path, '/')[-1] AS file_name
FROM checkpoint_files
WHERE regexp_full_match(path, '(offsets|commits)/(0|[1-9][0-9]*)')
    OR regexp_full_match(path, 'sources/0/shard-commit/(0|[1-9][0-9]*)/[^./][^/]*')

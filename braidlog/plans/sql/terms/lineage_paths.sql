-- Each listed shard with each ancestor, once for every length that a path between them has.
WITH RECURSIVE paths AS (
    SELECT stream_name, child AS shard_id, parent AS ancestor, 1 AS steps FROM parent_links
    UNION
    SELECT paths.stream_name, shard_id, parent, steps + 1
    FROM paths
    JOIN parent_links link ON link.stream_name = paths.stream_name AND child = ancestor
)
SELECT * FROM paths

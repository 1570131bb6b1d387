-- Each listed shard with each of its listed parents.
SELECT child.stream_name, child.shard_id AS child, parent.shard_id AS parent
FROM shard_listing child
JOIN shard_listing parent ON parent.stream_name = child.stream_name
    AND parent.shard_id IN (child.parent_shard_id, child.adjacent_parent_shard_id)

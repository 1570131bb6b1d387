SELECT consumer_id, shard_id, batch_no, iterator_type, iterator_position
FROM commit_entries JOIN last_finished USING (consumer_id, batch_no)

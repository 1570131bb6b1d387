-- The consumers whose last finished batch has no entries.
SELECT consumer_id FROM last_finished ANTI JOIN shard_commits USING (consumer_id, batch_no)

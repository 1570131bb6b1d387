-- The consumers that have lost a shard and do not allow that.
SELECT DISTINCT consumer_id
FROM consumer_entries JOIN started_consumers USING (consumer_id)
WHERE fails_on_loss AND NOT is_listed

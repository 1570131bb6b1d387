-- The write of the highest attempt for each consumer, batch and shard.
SELECT *
FROM shard_commits
QUALIFY row_number() OVER (PARTITION BY consumer_id, batch_no, shard_id ORDER BY attempt DESC) = 1

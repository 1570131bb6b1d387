-- The stored records that the reconciled positions in listed shards admit.
SELECT consumer_id, admitted.* EXCLUDE (iterator_type, iterator_position)
FROM reconcile_shards
JOIN consumers USING (consumer_id)
JOIN admitted_records admitted USING (stream_name, shard_id, iterator_type, iterator_position)
SEMI JOIN shard_listing USING (stream_name, shard_id)

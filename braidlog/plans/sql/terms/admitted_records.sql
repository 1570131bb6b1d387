-- Each position that occurs anywhere, with every stored record that it admits.
SELECT *
FROM (
    SELECT stream_name, shard_id, iterator_type, iterator_position FROM consumer_entries
    UNION
    SELECT stream_name, shard_id, iterator_type, iterator_position FROM initial_positions
    UNION
    SELECT stream_name, shard_id, iterator_type, iterator_position
    FROM logged_starts JOIN consumers USING (consumer_id)
)
JOIN (
    SELECT stream_name, shard_id, sequence_number, sequence_number::BIGNUM AS number,
        approximate_arrival_timestamp AS arrival, octet_length(data) AS bytes
    FROM stream_records
) USING (stream_name, shard_id)
WHERE CASE iterator_type
    WHEN 'TRIM_HORIZON' THEN true
    WHEN 'AT_SEQUENCE_NUMBER' THEN number >= iterator_position::BIGNUM
    WHEN 'AFTER_SEQUENCE_NUMBER' THEN number > iterator_position::BIGNUM
    WHEN 'AT_TIMESTAMP' THEN (epoch_us(arrival) // 1000)::BIGNUM >= iterator_position::BIGNUM END

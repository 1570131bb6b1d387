WITH placed AS (
    SELECT *, sequence_number::BIGNUM AS number,
        row_number() OVER (PARTITION BY stream_name, shard_id ORDER BY number) AS place
    FROM counted_records
)
SELECT stream_name, shard_id, (place - 1) // (SELECT (max(place) + 3) // 4 FROM placed) AS batch_no,
    count(*) AS records, sum(held)::BIGINT AS user_records,
    min(number)::TEXT AS first_sequence_number, max(number)::TEXT AS last_sequence_number
FROM placed
GROUP BY ALL

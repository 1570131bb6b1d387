WITH loads AS (
    SELECT open_shards.*, coalesce(arrivals, 0) AS records,
        count(*) OVER (PARTITION BY stream_name) AS shards,
        sum(arrivals) OVER (PARTITION BY stream_name) AS total
    FROM open_shards
    LEFT JOIN (
        SELECT stream_name, shard_id, count(*) AS arrivals
        FROM stream_records
        WHERE make_timestamp(epoch_us(approximate_arrival_timestamp))::DATE = DATE '2025-03-09'
        GROUP BY ALL
    ) USING (stream_name, shard_id)
)
SELECT stream_name, low.shard_id AS lower_shard_id, high.shard_id AS upper_shard_id,
    low.records + high.records AS combined_records, low.starting_hash_key, high.ending_hash_key
FROM loads low JOIN loads high USING (stream_name)
WHERE high.lowest = try(low.highest + 1::UHUGEINT) AND combined_records * low.shards < low.total

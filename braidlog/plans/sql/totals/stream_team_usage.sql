SELECT team, make_timestamp(epoch_us(approximate_arrival_timestamp))::DATE AS day,
    count(*) AS records, sum(octet_length(data))::BIGINT AS data_bytes,
    max(octet_length(data))::INT AS largest_record_bytes
FROM stream_records LEFT JOIN stream_catalog USING (stream_name)
GROUP BY ALL

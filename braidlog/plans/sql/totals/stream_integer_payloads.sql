SELECT stream_name, count(number) AS numbers, count(*) - count(number) AS rejected,
    sum(number)::BIGINT AS total, min(number) AS smallest, max(number) AS largest
FROM (
    SELECT stream_name, CASE WHEN regexp_full_match(data::TEXT, '[+-]?[0-9]+')
        THEN try_cast(data::TEXT AS INT) END AS number
    FROM user_records JOIN stream_catalog USING (stream_name)
    WHERE payload_format = 'integer'
)
GROUP BY ALL

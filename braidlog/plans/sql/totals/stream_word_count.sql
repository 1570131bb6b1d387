SELECT stream_name, try(decode(data)) AS word, count(*) AS occurrences
FROM user_records JOIN stream_catalog USING (stream_name)
WHERE payload_format = 'text'
GROUP BY ALL

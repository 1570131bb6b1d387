WITH varints AS (
    SELECT n, CASE WHEN n < 128 THEN printf('%02X', n)
        WHEN n < 16384 THEN printf('%02X%02X', n % 128 + 128, n // 128)
        ELSE printf('%02X%02X%02X', n % 128 + 128, n // 128 % 128 + 128, n // 16384) END AS digits
    FROM range(1048600) numbers(n)
), members AS (
    SELECT *,
        (row_number() OVER (PARTITION BY stream_name, shard_id ORDER BY row_id) - 1) // 50
            AS frame_no
    FROM outgoing_rows
    WHERE reason IS NULL
), keys AS (
    SELECT stream_name, shard_id, frame_no, partition_key,
        row_number() OVER (PARTITION BY stream_name, shard_id, frame_no ORDER BY min(row_id)) - 1
            AS key_index
    FROM members
    GROUP BY stream_name, shard_id, frame_no, partition_key
), key_tables AS (
    SELECT stream_name, shard_id, frame_no,
        string_agg('0A' || digits || hex(partition_key), '' ORDER BY key_index) AS key_table
    FROM keys JOIN varints ON n = strlen(partition_key)
    GROUP BY ALL
), messages AS (
    SELECT members.*, '08' || position.digits || '1A' || size.digits || hex(data) AS message
    FROM members
    JOIN keys USING (stream_name, shard_id, frame_no, partition_key)
    JOIN varints position ON position.n = key_index
    JOIN varints size ON size.n = octet_length(data)
), frames AS (
    SELECT stream_name, shard_id, frame_no, count(*)::INT AS sub_records,
        arg_min(partition_key, row_id) AS partition_key,
        any_value(key_table) || string_agg('1A' || digits || message, '' ORDER BY row_id) AS body
    FROM messages
    JOIN varints ON n = length(message) // 2
    JOIN key_tables USING (stream_name, shard_id, frame_no)
    GROUP BY ALL
)
SELECT * EXCLUDE (body), unhex('F3899AC2' || body || md5(unhex(body))) AS data FROM frames

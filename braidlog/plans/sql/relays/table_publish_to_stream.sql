SELECT printf('shardId-%012d', ('0x' || md5(user_id::TEXT)[1])::INT // 4) AS shard_id,
    event_id, ts, user_id, event_type, value, props
FROM events
WHERE user_id IS NOT NULL

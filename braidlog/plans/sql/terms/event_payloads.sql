-- Each distinct payload that is an event, with its fields.
WITH payloads AS (
    SELECT data FROM landed_records UNION SELECT data FROM user_records
), objects AS MATERIALIZED (
    SELECT data, try_cast(try(decode(data)) AS JSON) AS body FROM payloads
), typed AS (
    SELECT data,
        CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN body ->> '$.id' END AS event_id,
        CASE WHEN json_type(body, '$.kind') = 'VARCHAR' THEN body ->> '$.kind' END AS kind,
        CASE WHEN json_type(body, '$.ts') LIKE '%BIGINT'
            THEN try_cast(body ->> '$.ts' AS BIGINT) END AS millis,
        CASE WHEN json_type(body, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> '$.value' AS DOUBLE) END AS value,
        CASE WHEN json_type(body, '$.n') LIKE '%BIGINT'
            THEN try_cast(body ->> '$.n' AS BIGINT) END AS counter,
        CASE WHEN json_type(body, '$.ref') = 'VARCHAR' THEN body ->> '$.ref' END AS ref
    FROM objects
)
SELECT *, epoch_ms(millis) AS event_time
FROM typed
WHERE event_id IS NOT NULL AND kind IS NOT NULL AND millis BETWEEN 0 AND 253370764799999

-- The Protocol Buffers fields of every frame, read one per step. sub_at is 0 for the fields of
-- the body, and otherwise the place in the body of the sub-record that they belong to.
WITH RECURSIVE fields AS (
    SELECT stream_name, shard_id, sequence_number, 0 AS sub_at, 0 AS place,
        NULL::HUGEINT AS tag, NULL::HUGEINT AS number, '' AS content, body AS rest,
        []::HUGEINT[] AS open_groups, true AS parses
    FROM enveloped_records
    WHERE is_frame
    UNION ALL
    SELECT stream_name, shard_id, sequence_number, message.sub_at, message.place + 1,
        CASE WHEN message.open_groups = [] THEN tag END, number,
        after_tag[length(number_hex) + 1:width], after_tag[width + 1:], groups_after,
        coalesce(
            tag BETWEEN 8 AND 4294967295 AND width <= length(after_tag)
            AND (tag % 8 <> 4 OR message.open_groups[-1] = tag // 8)
            AND (width < length(after_tag) OR groups_after = []), false)
    FROM (
        SELECT *,
            CASE WHEN tag % 8 = 0 AND number IS NOT NULL THEN length(number_hex)
                WHEN tag % 8 = 1 THEN 16
                WHEN tag % 8 = 2 AND number < 1e9 THEN length(number_hex) + 2 * number::BIGINT
                WHEN tag % 8 IN (3, 4) THEN 0
                WHEN tag % 8 = 5 THEN 8 END AS width,
            CASE tag % 8 WHEN 3 THEN list_append(message.open_groups, tag // 8)
                WHEN 4 THEN array_pop_back(message.open_groups)
                ELSE message.open_groups END AS groups_after
        FROM (
            SELECT *, varints[1] AS tag, varints[2] AS number
            FROM (
                SELECT *, [list_sum([
                    (('0x' || digits[2 * i + 1:2 * i + 2])::INT % 128)::HUGEINT << (7 * i)
                    FOR i IN range(length(digits) // 2)]) % (1::HUGEINT << 64)
                    FOR digits IN [tag_hex, number_hex]] AS varints
                FROM (
                    SELECT *,
                        regexp_extract(message.rest, '^([89A-F].){0,9}[0-7].') AS tag_hex,
                        message.rest[length(tag_hex) + 1:] AS after_tag,
                        regexp_extract(after_tag, '^([89A-F].){0,9}[0-7].') AS number_hex
                    FROM (
                        SELECT stream_name, shard_id, sequence_number, unnest([
                            {sub_at: sub_at, place: place, rest: rest, open_groups: open_groups},
                            CASE WHEN sub_at = 0 AND tag = 26
                                THEN {sub_at: place, place: 0, rest: content, open_groups: []} END
                        ]) AS message
                        FROM fields
                        WHERE parses
                    )
                    WHERE message.rest <> ''
                )
            )
        )
    )
)
SELECT * FROM fields

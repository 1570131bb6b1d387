WITH RECURSIVE calls AS (
    SELECT writer_id, call_no, batch_no, count(*) AS handed_rows,
        min(row_id) FILTER (reason IS NOT NULL) AS refused,
        row_number() OVER (PARTITION BY writer_id ORDER BY call_no) AS turn
    FROM outgoing_rows
    GROUP BY writer_id, call_no, batch_no
), turns AS (
    SELECT DISTINCT writer_id, 0::BIGINT AS turn, '' AS outcome, NULL::BIGINT AS highest FROM calls
    UNION ALL
    SELECT writer_id, calls.turn,
        CASE WHEN batch_no <= highest THEN 'skipped' WHEN refused IS NULL THEN 'written'
            ELSE 'failed' END AS verdict,
        if(verdict = 'written', batch_no, highest)
    FROM turns JOIN calls USING (writer_id)
    WHERE calls.turn = turns.turn + 1
)
SELECT writer_id, call_no, batch_no, outcome, handed_rows,
    if(outcome = 'written', handed_rows, 0) AS written_rows,
    CASE WHEN outcome = 'failed' THEN refused END AS first_refused_row_id
FROM calls JOIN turns USING (writer_id, turn)

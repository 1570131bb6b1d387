-- Each consumer's highest finished batch.
SELECT consumer_id, max(batch_no) AS batch_no
FROM offset_log
WHERE finished_at IS NOT NULL
GROUP BY consumer_id

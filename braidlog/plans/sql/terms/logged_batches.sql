-- Every planned batch, with whether its offset text is valid.
SELECT offset_log.*, name IS NOT NULL AS is_valid,
    metadata.stream_name AS offset_stream_name, metadata.batch_no AS offset_batch_no
FROM offset_log
LEFT JOIN offset_sections metadata ON text = offset_json AND name = 'metadata'

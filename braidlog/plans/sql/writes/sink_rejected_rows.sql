SELECT row_id, writer_id, call_no, stream_name, reason FROM outgoing_rows WHERE reason IS NOT NULL

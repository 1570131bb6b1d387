-- The landed rows whose data is an event.
SELECT * FROM landed_records JOIN event_payloads USING (data)

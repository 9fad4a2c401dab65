-- The staging record of every room record, under its record id.
SELECT e.* REPLACE (d.json_content AS JSON_CONTENT)
FROM record_envelopes e
JOIN room_documents d USING (record_id)

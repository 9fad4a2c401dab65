-- The bodies of the uploads that could be parsed.
SELECT upload_id AS id, body FROM parse_files WHERE outcome = 'ok'

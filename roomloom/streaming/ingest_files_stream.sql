-- The newest readable upload of every path, with its vector.
SELECT i.file_path, upload_id, modified_at, title, embedding
FROM ingest_files i
JOIN content_files USING (upload_id)
WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY i.file_path ORDER BY modified_at DESC, upload_id DESC) = 1

-- Every upload, parsed and embedded.
-- Reads upload_texts as texts.
SELECT p.*, embedding FROM parse_files p LEFT JOIN text_vectors ON id = upload_id

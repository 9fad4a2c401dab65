-- The texts of the documents table.
SELECT doc_id AS id, text AS body FROM documents

-- The document of every room record.
SELECT record_id, json_content FROM room_documents

-- The document table once all three streams have been read.
SELECT * EXCLUDE json_size FROM room_documents

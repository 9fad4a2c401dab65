-- The hashed vector of every document.
-- Reads document_texts as texts.
SELECT id AS doc_id, token_count, embedding FROM text_vectors

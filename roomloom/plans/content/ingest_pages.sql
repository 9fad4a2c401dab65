-- Every fetched page, parsed and embedded.
-- Reads page_texts as texts.
SELECT p.*, embedding FROM parse_pages p LEFT JOIN text_vectors ON id = page_id

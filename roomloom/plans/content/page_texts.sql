-- The bodies of the fetched pages.
SELECT page_id AS id, body FROM parse_pages WHERE body IS NOT NULL

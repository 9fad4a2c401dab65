-- The title and body of every fetched page.
SELECT page_id, url, title, body FROM pages JOIN html_texts ON kind = 'page' AND id = page_id

-- The title and body of every upload and every fetched page when it is read as HTML.
WITH markup AS (
    SELECT 'upload' AS kind, upload_id AS id, file_text AS html FROM content_files
    UNION ALL
    SELECT 'page', page_id, html FROM pages
), visible AS (
    SELECT kind, id, html
        .regexp_replace(
            '(?is)<script(\s[^>]*)?>.*?</script\s*>|<style(\s[^>]*)?>.*?</style\s*>', '', 'g')
        .regexp_replace('(?s)<!--.*?-->', '', 'g') AS html
    FROM markup
), cut AS (
    SELECT kind, id, regexp_extract(html, '(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>', 1) AS title,
        html.regexp_replace('(?is)<head(\s[^>]*)?>.*?</head\s*>', '', 'g')
            .regexp_replace('<[^>]*>', ' ', 'g') AS body
    FROM visible
), finished AS (
    SELECT kind, id, trim(regexp_replace(
        replace(replace(replace(replace(replace(COLUMNS(['title', 'body']),
            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'),
        '[\s\v]+', ' ', 'g'), ' ')
    FROM cut
)
SELECT kind, id, nullif(title, '') AS title, body FROM finished

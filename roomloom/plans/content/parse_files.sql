-- The outcome, title and body of every upload.
WITH kinds AS (
    SELECT *, regexp_matches(file_path, '(?i)[.]html?$') AS is_html,
        regexp_matches(file_path, '(?i)[.](txt|md)$') AS is_plain
    FROM content_files
)
SELECT upload_id, file_path,
    CASE WHEN NOT (is_html OR is_plain) THEN 'unsupported'
        WHEN file_text IS NULL THEN 'unreadable'
        ELSE 'ok'
    END AS outcome,
    title,
    if(is_plain, trim(regexp_replace(file_text, '[\s\v]+', ' ', 'g'), ' '), h.body) AS body
FROM kinds
LEFT JOIN html_texts h ON is_html AND kind = 'upload' AND id = upload_id

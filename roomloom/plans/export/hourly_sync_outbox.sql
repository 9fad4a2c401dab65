-- The rooms and files of each property that changed in the hour before each sync.
WITH uploads AS (
    SELECT upload_id, file_path, modified_at, arrived_at, [title, body] AS content,
        split_part(file_path, '/', 2) AS propertycode
    FROM parse_files
    JOIN content_files USING (upload_id, file_path)
    WHERE outcome = 'ok' AND regexp_matches(file_path, '^content/[^/]+/')
), fresh AS (
    SELECT * FROM uploads u
    WHERE NOT EXISTS (
        SELECT 1 FROM uploads o
        WHERE o.file_path = u.file_path
            AND (o.arrived_at, o.upload_id) < (u.arrived_at, u.upload_id)
            AND (o.modified_at, o.upload_id) > (u.modified_at, u.upload_id)
    )
), changes AS (
    SELECT arrived_at, propertycode, file_path FROM fresh
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY file_path ORDER BY arrived_at, upload_id)
    UNION ALL BY NAME
    SELECT arrived_at, sent.PROPERTY_CODE AS propertycode, JSON_ID AS room_id
    FROM changed_documents_export sent
    JOIN export_runs USING (run_id)
), counted AS (
    SELECT *, date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS sync_at,
        count(DISTINCT room_id) OVER so_far AS room_count,
        count(DISTINCT file_path) OVER so_far AS file_count
    FROM changes
    WINDOW so_far AS (PARTITION BY propertycode ORDER BY date_trunc('hour', arrived_at))
)
SELECT sync_at, propertycode, list_sort(list_distinct(list(room_id))) AS room_ids,
    list_sort(list_distinct(list(file_path))) AS file_paths, room_count, file_count
FROM counted
GROUP BY ALL

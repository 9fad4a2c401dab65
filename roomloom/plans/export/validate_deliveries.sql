-- The verdict on the latest file of each feed of each run, with counts of its records.
WITH slots AS (
    SELECT run_id, feed, required, (
        SELECT last(file_id ORDER BY arrived_at, file_id) FROM inbox_files f
        WHERE f.run_id = r.run_id AND f.feed = feed_columns.feed
    ) AS file_id
    FROM feed_columns, (SELECT DISTINCT run_id FROM inbox_files) r
), tallies AS (
    SELECT file_id, count(*) AS records, count(*) FILTER (len(fields) < len(header)) AS shorter,
        count(*) FILTER (len(fields) > len(header)) AS longer
    FROM file_records
    JOIN file_headers USING (file_id)
    WHERE record_no > 1
    GROUP BY file_id
)
SELECT run_id, feed, file_id,
    CASE WHEN file_id IS NULL THEN 'missing_file'
        WHEN header IS NULL THEN 'empty_file'
        WHEN NOT list_has_all(header, required) THEN 'missing_columns'
        ELSE 'ok'
    END AS verdict,
    list_sort(list_filter(required, lambda name: NOT list_contains(header, name)))
        .list_aggregate('string_agg', ',') AS missing_columns,
    list_sort(list_distinct(list_filter(header, lambda name: NOT list_contains(required, name))))
        .list_aggregate('string_agg', ',') AS extra_columns,
    coalesce(records, 0) AS record_count,
    coalesce(shorter, 0) AS short_records,
    coalesce(longer, 0) AS long_records
FROM slots
LEFT JOIN file_headers USING (file_id)
LEFT JOIN tallies USING (file_id)

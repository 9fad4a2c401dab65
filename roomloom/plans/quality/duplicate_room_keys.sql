-- The rooms that come more than once in a run, and how their records differ.
WITH varying_cells AS (
    SELECT run_id, propertycode, functionroomid, column_name
    FROM room_cells
    GROUP BY ALL
    HAVING count(DISTINCT [text]) > 1
), differences AS (
    SELECT run_id, propertycode, functionroomid,
        string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
    FROM varying_cells
    GROUP BY ALL
), variants AS (
    SELECT * EXCLUDE record_id, count(*) AS copies, max(record_id) AS last_id
    FROM cleanse_rooms
    GROUP BY ALL
)
SELECT run_id, propertycode, functionroomid, sum(copies)::BIGINT AS row_count,
    count(*) AS variant_count, differing_columns, max(last_id) AS last_record_id
FROM variants
LEFT JOIN differences USING (run_id, propertycode, functionroomid)
WHERE propertycode IS NOT NULL AND functionroomid IS NOT NULL
GROUP BY ALL
HAVING row_count > 1

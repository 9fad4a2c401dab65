-- The keys of the child rows that belong to no room, with the likely cause.
WITH orphans AS (
    SELECT feed, run_id, propertycode, functionroomid, count(*) AS row_count
    FROM child_parents
    WHERE parents = 0
    GROUP BY ALL
)
SELECT * EXCLUDE row_count,
    CASE WHEN propertycode IS NULL OR functionroomid IS NULL THEN 'null_key'
        WHEN EXISTS (SELECT 1 FROM cleanse_rooms r
            WHERE r.propertycode = o.propertycode AND r.functionroomid = o.functionroomid)
            THEN 'other_run'
        WHEN EXISTS (SELECT 1 FROM cleanse_rooms r
            WHERE r.run_id = o.run_id AND r.functionroomid = o.functionroomid)
            THEN 'other_property'
        ELSE 'unknown_room'
    END AS cause,
    row_count
FROM orphans o

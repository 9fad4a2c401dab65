-- The component links whose exported base id names no room, or not the one that was meant.
WITH judged AS (
    SELECT run_id, propertycode, functionroomid, basefunctionroomid AS exported_base_id, base_id,
        CASE
        WHEN base_id IS NULL THEN 'no_base'
        WHEN NOT EXISTS (SELECT 1 FROM cleanse_rooms r WHERE r.run_id = c.run_id
            AND r.propertycode = c.propertycode AND r.functionroomid = c.base_id) THEN 'dangling'
        WHEN basefunctionroomid != base_id AND EXISTS (SELECT 1 FROM cleanse_rooms r
            WHERE r.run_id = c.run_id AND r.propertycode = c.propertycode
                AND r.functionroomid = c.basefunctionroomid) THEN 'wrong_room'
        WHEN basefunctionroomid IS DISTINCT FROM base_id THEN 'misspelled'
    END AS finding
    FROM cleansed_feeds c
    WHERE feed = 'components' AND propertycode IS NOT NULL AND functionroomid IS NOT NULL
)
SELECT *, count(*) AS row_count FROM judged WHERE finding IS NOT NULL GROUP BY ALL

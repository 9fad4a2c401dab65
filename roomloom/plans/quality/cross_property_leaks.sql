-- What matching by id alone adds where several properties of a run use the same room id.
WITH shared AS (
    SELECT run_id, functionroomid, count(DISTINCT propertycode) AS property_count,
        count(*) AS room_rows
    FROM cleanse_rooms
    WHERE functionroomid IS NOT NULL
    GROUP BY ALL
    HAVING property_count > 1
), foreign_pairs AS (
    SELECT run_id, functionroomid, feed
    FROM cleanse_rooms r
    JOIN child_parents c USING (run_id, functionroomid)
    WHERE (r.propertycode = c.propertycode) IS NOT TRUE
)
SELECT shared.*, room_rows * (room_rows - 1) AS surplus_records,
    count(*) FILTER (feed = 'setups') AS foreign_setups,
    count(*) FILTER (feed = 'components') AS foreign_components
FROM shared
LEFT JOIN foreign_pairs USING (run_id, functionroomid)
GROUP BY ALL

-- Every room with the group that links of either direction tie it to.
WITH RECURSIVE steps AS (
    SELECT run_id, propertycode, functionroomid AS here, base_id AS there FROM room_links
    UNION
    SELECT run_id, propertycode, base_id, functionroomid FROM room_links
), members AS (
    SELECT run_id, propertycode, functionroomid FROM cleanse_rooms
    WHERE propertycode IS NOT NULL AND functionroomid IS NOT NULL
    UNION
    SELECT run_id, propertycode, here FROM steps
), joined AS (
    SELECT *, functionroomid AS here FROM members
    UNION
    SELECT run_id, propertycode, functionroomid, there
    FROM joined
    JOIN steps USING (run_id, propertycode, here)
)
SELECT run_id, propertycode, functionroomid, min(here) AS group_id, count(*) AS group_size, EXISTS (
    SELECT 1 FROM cleanse_rooms r
    WHERE r.run_id = j.run_id AND r.propertycode = j.propertycode
        AND r.functionroomid = j.functionroomid
) AS has_record
FROM joined j
GROUP BY run_id, propertycode, functionroomid

-- All that each room reaches, itself included if it lies on a cycle, by the fewest links.
WITH RECURSIVE reached (run_id, propertycode, functionroomid, base_id, link_depth)
USING KEY (run_id, propertycode, functionroomid, base_id) AS (
    SELECT *, 1 FROM room_links
    UNION ALL
    SELECT DISTINCT p.run_id, p.propertycode, p.functionroomid, l.base_id, p.link_depth + 1
    FROM reached p
    JOIN room_links l
        ON l.run_id = p.run_id AND l.propertycode = p.propertycode AND l.functionroomid = p.base_id
    ANTI JOIN recurring.reached k ON k.run_id = p.run_id AND k.propertycode = p.propertycode
        AND k.functionroomid = p.functionroomid AND k.base_id = l.base_id
)
SELECT * FROM reached

-- Every room on a cycle, with the group of rooms that reach it and that it reaches.
SELECT p.run_id, p.propertycode, p.functionroomid, min(p.base_id) AS cycle_id,
    count(*) AS cycle_size,
    min(p.link_depth) FILTER (p.base_id = p.functionroomid) AS shortest_loop
FROM room_paths p
JOIN room_paths back ON back.run_id = p.run_id AND back.propertycode = p.propertycode
    AND back.functionroomid = p.base_id AND back.base_id = p.functionroomid
GROUP BY ALL

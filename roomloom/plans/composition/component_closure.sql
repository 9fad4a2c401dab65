-- Every room with each other room that it contains.
SELECT *, NOT EXISTS (
    SELECT 1 FROM room_links l
    WHERE l.run_id = p.run_id AND l.propertycode = p.propertycode AND l.functionroomid = p.base_id
) AS is_leaf
FROM room_paths p
WHERE functionroomid != base_id

-- Every combined room's stated area beside the sum of its leaves.
WITH areas AS (
    SELECT run_id, propertycode, functionRoomId AS id,
        if(areaInSquareFeet > 0 AND isfinite(areaInSquareFeet), areaInSquareFeet::DOUBLE, NULL)
            AS area
    FROM type_rooms
    QUALIFY record_id = max(record_id) OVER (PARTITION BY run_id, propertycode, functionRoomId)
)
SELECT c.run_id, c.propertycode, functionroomid, count(*) AS leaf_count,
    count(*) - count(leaf.area) AS unknown_leaves, own.area AS stated_area,
        sum(leaf.area) AS leaf_area,
    if(unknown_leaves = 0, stated_area / leaf_area, NULL) AS area_ratio
FROM component_closure c
LEFT JOIN areas leaf
    ON leaf.run_id = c.run_id AND leaf.propertycode = c.propertycode AND leaf.id = base_id
LEFT JOIN areas own
    ON own.run_id = c.run_id AND own.propertycode = c.propertycode AND own.id = functionroomid
WHERE is_leaf
GROUP BY c.run_id, c.propertycode, functionroomid, own.area

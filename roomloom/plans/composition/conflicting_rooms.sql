-- The pairs of rooms whose footprints intersect.
WITH pairs AS (
    SELECT run_id, propertycode, a.functionroomid AS room_a, b.functionroomid AS room_b,
        list(base_id) AS shared
    FROM room_footprints a
    JOIN room_footprints b USING (run_id, propertycode, base_id)
    WHERE a.functionroomid < b.functionroomid
    GROUP BY ALL
)
SELECT * EXCLUDE shared,
    CASE WHEN list_has_all(shared, [room_a, room_b]) THEN 'cycle'
        WHEN list_contains(shared, room_b) THEN 'a_contains_b'
        WHEN list_contains(shared, room_a) THEN 'b_contains_a'
        ELSE 'overlap'
    END AS relation,
    len(shared) AS shared_count
FROM pairs

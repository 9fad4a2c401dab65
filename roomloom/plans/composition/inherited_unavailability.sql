-- Every combined room's closures, merged from its own and those of all rooms inside it.
WITH inherited AS (
    SELECT f.*, starts, ends
    FROM room_footprints f
    SEMI JOIN room_links USING (run_id, propertycode, functionroomid)
    JOIN merged_periods p
        ON p.run_id = f.run_id AND p.propertycode = f.propertycode AND p.functionroomid = f.base_id
), openings AS (
    SELECT DISTINCT run_id, propertycode, functionroomid, starts FROM inherited p
    WHERE NOT EXISTS (
        SELECT 1 FROM inherited o
        WHERE o.run_id = p.run_id AND o.propertycode = p.propertycode
            AND o.functionroomid = p.functionroomid
            AND o.starts < p.starts AND o.ends + INTERVAL 1 SECOND >= p.starts
    )
)
SELECT o.run_id, o.propertycode, o.functionroomid,
    strftime(o.starts, '%Y-%m-%dT%H:%M:%S') AS period_start,
    strftime(max(p.ends), '%Y-%m-%dT%H:%M:%S') AS period_end,
    count(DISTINCT base_id) AS source_rooms, bool_or(base_id = o.functionroomid) AS has_own
FROM inherited p
ASOF JOIN openings o ON o.run_id = p.run_id AND o.propertycode = p.propertycode
    AND o.functionroomid = p.functionroomid AND p.starts >= o.starts
GROUP BY ALL

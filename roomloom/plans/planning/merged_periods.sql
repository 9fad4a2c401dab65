-- Every room's usable periods in a run after merging, as timestamps.
-- A period opens a merged one unless an earlier one reaches up to it.
WITH timed AS (
    SELECT run_id, propertycode, functionroomid, try_cast(startDateTime AS TIMESTAMP) AS starts,
        try_cast(endDateTime AS TIMESTAMP) AS ends
    FROM unavailable_periods
    WHERE propertycode IS NOT NULL AND functionroomid IS NOT NULL AND starts <= ends
), openings AS (
    SELECT DISTINCT run_id, propertycode, functionroomid, starts FROM timed p
    WHERE NOT EXISTS (
        SELECT 1 FROM timed o
        WHERE o.run_id = p.run_id AND o.propertycode = p.propertycode
            AND o.functionroomid = p.functionroomid
            AND o.starts < p.starts AND o.ends + INTERVAL 1 SECOND >= p.starts
    )
)
SELECT o.run_id, o.propertycode, o.functionroomid, o.starts, max(p.ends) AS ends,
    count(*) AS source_periods
FROM timed p
ASOF JOIN openings o ON o.run_id = p.run_id AND o.propertycode = p.propertycode
    AND o.functionroomid = p.functionroomid AND p.starts >= o.starts
GROUP BY ALL

-- Every property's free rooms and places on each day of 2024.
WITH room_days AS (
    SELECT run_id, propertycode, functionroomid,
        if(maximumOccupancy > 0, maximumOccupancy, NULL) AS places,
        DATE '2024-01-01' + unnest(range(366))::INTEGER AS calendar_day
    FROM current_deliveries
), judged AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM merged_periods p
        WHERE p.run_id = r.run_id AND p.propertycode = r.propertycode
            AND p.functionroomid = r.functionroomid
            AND r.calendar_day BETWEEN p.starts::DATE AND p.ends::DATE
    ) AS is_free
    FROM room_days r
)
SELECT propertycode, calendar_day, count(*) FILTER (is_free) AS free_rooms,
    count(*) FILTER (NOT is_free) AS blocked_rooms,
    coalesce(sum(places) FILTER (is_free), 0)::BIGINT AS free_occupancy,
    max(places) FILTER (is_free) AS largest_free
FROM judged
GROUP BY ALL

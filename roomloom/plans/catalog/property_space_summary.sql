-- Current meeting space by property and status, with subtotals.
WITH measured AS (
    SELECT *,
        if(areaInSquareFeet > 0 AND isfinite(areaInSquareFeet), areaInSquareFeet::DOUBLE, NULL)
        AS area
    FROM current_deliveries
)
SELECT CASE grouping(propertycode, status) WHEN 0 THEN 'status'
    WHEN 1 THEN 'property' ELSE 'total' END
        AS grain,
    propertycode, status, count(*) AS room_count,
    count(*) FILTER (combinationFunctionRoom) AS combined_rooms,
    count(*) - count(area) AS rooms_without_area,
    coalesce(sum(area) FILTER (combinationFunctionRoom IS NOT TRUE), 0) AS base_area,
    max(area) AS largest_area
FROM measured
GROUP BY ROLLUP (propertycode, status)
HAVING count(*) > 0

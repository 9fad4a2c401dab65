-- The setups with over four times, or under a quarter of, their layout's median floor per guest.
WITH cases AS (
    SELECT DISTINCT propertycode, functionroomid,
        translate(setup_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS layout,
        capacity, areaInSquareFeet::DOUBLE / capacity AS sq_ft_per_guest
    FROM current_deliveries
    JOIN type_setups USING (run_id, propertycode, functionroomid)
    WHERE areaInSquareFeet > 0 AND isfinite(areaInSquareFeet)
        AND setup_name IS NOT NULL AND capacity > 0
), medians AS (
    SELECT layout, list_sort(list(sq_ft_per_guest))[(count(*) + 1) // 2] AS layout_median
    FROM cases
    GROUP BY layout
)
SELECT *
FROM cases
JOIN medians USING (layout)
WHERE sq_ft_per_guest > 4 * layout_median OR sq_ft_per_guest < layout_median / 4

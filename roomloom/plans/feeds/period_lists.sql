-- The periods of every room record as a list and as JSON text.
WITH packed AS (
    SELECT *, {startDateTime: startDateTime, endDateTime: endDateTime} AS item
    FROM unavailable_periods
)
SELECT record_id, run_id, functionroomid, list(item ORDER BY period_no) AS items,
    '[' || string_agg(json_merge_patch('{}', to_json(item)), ',' ORDER BY period_no) || ']'
        AS items_json
FROM packed
GROUP BY ALL

-- The one or two unavailable periods of every room record.
WITH windows AS (
    SELECT record_id, run_id, propertycode, functionRoomId AS functionroomid,
        statusCode = 'AV' AND startdatetime != '1900-01-01T00:00:00'
            AND enddatetime != '9999-12-31T23:59:59' AS both_sides,
        both_sides OR (statusCode = 'AV' AND enddatetime = '9999-12-31T23:59:59') AS before_start,
        opening.exact, opening.day_before, closing.day AS last_day, closing.day_after
    FROM type_rooms
    LEFT JOIN bound_readings opening ON opening.bound = startdatetime
    LEFT JOIN bound_readings closing ON closing.bound = enddatetime
)
SELECT record_id, run_id, propertycode, functionroomid, 1 AS period_no,
    if(before_start, '1900-01-01T00:00:00', exact) AS startDateTime,
    if(before_start, day_before, last_day::VARCHAR) || 'T23:59:59' AS endDateTime
FROM windows
UNION ALL
SELECT record_id, run_id, propertycode, functionroomid, 2,
    day_after || 'T00:00:00', '9999-12-31T23:59:59'
FROM windows
WHERE both_sides

-- The bounds of every window as periods print them.
SELECT record_id, opening.day || 'T00:00:00' AS start_of_first_day, opening.exact AS exact_start,
    closing.day || 'T23:59:59' AS end_of_last_day
FROM type_rooms
LEFT JOIN bound_readings opening ON opening.bound = startdatetime
LEFT JOIN bound_readings closing ON closing.bound = enddatetime

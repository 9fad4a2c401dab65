-- The days before and after every window.
SELECT record_id, opening.day_before, closing.day_after
FROM type_rooms
LEFT JOIN bound_readings opening ON opening.bound = startdatetime
LEFT JOIN bound_readings closing ON closing.bound = enddatetime

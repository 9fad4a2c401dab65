-- The end of every window.
SELECT record_id, enddatetime FROM type_rooms

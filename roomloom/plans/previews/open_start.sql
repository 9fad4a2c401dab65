-- The start of every window.
SELECT record_id, startdatetime FROM type_rooms

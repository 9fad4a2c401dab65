-- The staging records of the accepted runs in the inbox.
-- Reads accepted_rooms as room_headers.
-- Reads accepted_components as room_components.
-- Reads accepted_setups as room_setups.
SELECT * FROM room_export

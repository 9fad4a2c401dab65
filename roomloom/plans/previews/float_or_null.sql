-- The measures in metres.
SELECT record_id, arealnSquareMeters, lengthInMeters, widthInMeters FROM type_rooms

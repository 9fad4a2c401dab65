-- The measures in feet.
SELECT record_id, areaInSquareFeet, lengthInFeet, widthInFeet FROM type_rooms

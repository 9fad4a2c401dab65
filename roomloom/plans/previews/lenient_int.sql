-- The occupancies.
SELECT record_id, minimumOccupancy, maximumOccupancy, optimalOccupancy FROM type_rooms

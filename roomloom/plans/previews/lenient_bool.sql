-- The flags.
SELECT record_id, combinationFunctionRoom, shareable FROM type_rooms

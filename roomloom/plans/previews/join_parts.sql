-- Every room record with its JSON list of components.
SELECT record_id, run_id, propertycode, functionroomid, parts_json AS functionRoomParts
FROM room_lists

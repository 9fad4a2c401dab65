-- Every room's name, or its id.
SELECT record_id, functionRoomName FROM type_rooms

-- Every room record with both JSON lists of children.
SELECT record_id, run_id, propertycode, functionroomid, parts_json AS functionRoomParts,
    setups_json AS functionRoomSetupTypes
FROM room_lists

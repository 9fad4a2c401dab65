-- The JSON list of setups under every complete room key.
SELECT run_id, propertycode, functionroomid, items_json AS functionRoomSetupTypes
FROM setup_lists
WHERE propertycode IS NOT NULL AND functionroomid IS NOT NULL

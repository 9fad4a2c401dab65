-- The JSON list of components under every complete room key.
SELECT run_id, propertycode, functionroomid, items_json AS functionRoomParts
FROM part_lists
WHERE propertycode IS NOT NULL AND functionroomid IS NOT NULL

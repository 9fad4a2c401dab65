-- Every component as a JSON item.
SELECT run_id, propertycode, functionroomid, item_json AS functionRoomParts FROM part_items

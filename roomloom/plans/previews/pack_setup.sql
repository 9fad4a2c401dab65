-- Every setup as a JSON item.
SELECT run_id, propertycode, functionroomid, item_json AS functionRoomSetupTypes FROM setup_items

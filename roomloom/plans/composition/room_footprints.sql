-- Every linked id with itself and with all that it reaches.
SELECT run_id, propertycode, functionroomid, base_id FROM room_paths
UNION
SELECT run_id, propertycode, functionroomid, functionroomid FROM room_links
UNION
SELECT run_id, propertycode, base_id, base_id FROM room_links

-- The searchable text of every current room.
SELECT record_id AS id, propertycode, functionroomid, concat_ws(' ', functionRoomName, description,
    string_agg(DISTINCT setup_name, ' ' ORDER BY setup_name)) AS body
FROM current_deliveries
LEFT JOIN type_setups USING (run_id, propertycode, functionroomid)
GROUP BY record_id, propertycode, functionroomid, functionRoomName, description

-- The JSON document of every room record and its size in bytes.
SELECT record_id, m.run_id, m.propertycode, m.functionroomid,
    '{' || concat_ws(',', members, '"functionRoomSetupTypes":' || setups_json,
        '"functionRoomParts":' || parts_json, '"functionRoomOOO":' || periods_json) || '}'
        AS json_content,
    strlen(json_content) AS json_size
FROM room_members m
JOIN room_lists USING (record_id)

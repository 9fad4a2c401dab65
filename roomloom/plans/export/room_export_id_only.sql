-- The staging records of all runs when rows are matched by run and room id alone.
SELECT e.* EXCLUDE record_id REPLACE (
    '{' || concat_ws(',', members, '"functionRoomSetupTypes":' || s.items_json,
        '"functionRoomParts":' || c.items_json, '"functionRoomOOO":' || p.items_json) || '}'
        AS JSON_CONTENT
)
FROM record_envelopes e
JOIN room_members m USING (record_id)
LEFT JOIN setup_lists s ON s.by_id AND s.run_id = e.run_id AND s.functionroomid = e.JSON_ID
LEFT JOIN part_lists c ON c.by_id AND c.run_id = e.run_id AND c.functionroomid = e.JSON_ID
LEFT JOIN period_lists p ON p.run_id = e.run_id AND p.functionroomid = e.JSON_ID

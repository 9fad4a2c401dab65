-- One payload of current room documents for every property.
SELECT propertycode, count(*) AS room_count, max(extracted_at) AS extracted_at,
    '{"propertyCode":' || to_json(propertycode) || ',"functionRooms":['
        || string_agg(json_content, ',' ORDER BY functionroomid) || ']}' AS payload
FROM current_rooms
GROUP BY propertycode

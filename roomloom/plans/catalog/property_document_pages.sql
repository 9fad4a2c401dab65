-- Every property's current room documents in pages of about a hundred.
WITH paged AS (
    SELECT *, (count(*) OVER (PARTITION BY propertycode) + 99) // 100 AS page_count
    FROM current_rooms
)
SELECT propertycode, ('0x' || left(md5(functionroomid), 8))::BIGINT % page_count + 1 AS page_no,
    page_count, count(*) AS room_count, max(extracted_at) AS extracted_at,
    '{"propertyCode":' || to_json(propertycode) || ',"functionRooms":['
        || string_agg(json_content, ',' ORDER BY functionroomid) || ']}' AS payload
FROM paged
GROUP BY propertycode, page_no, page_count

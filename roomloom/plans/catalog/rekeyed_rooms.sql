-- Every room with the first lookalike that appeared after it was last seen.
WITH sized AS (
    SELECT *,
        translate(functionRoomName, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS folded_name
    FROM current_deliveries
    WHERE areaInSquareFeet > 0
)
SELECT propertycode, gone.functionroomid AS old_id, came.functionroomid AS new_id,
    gone.extracted_at AS last_seen_at, came.first_extracted_at AS first_seen_at
FROM sized gone
JOIN sized came USING (propertycode, folded_name, areaInSquareFeet)
WHERE came.first_extracted_at > gone.extracted_at
QUALIFY row_number() OVER (PARTITION BY gone.record_id ORDER BY first_seen_at, new_id) = 1

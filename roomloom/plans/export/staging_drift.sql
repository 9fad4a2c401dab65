-- Every room that is staged or delivered, and whether the two agree.
WITH staged AS (
    SELECT property_code AS propertycode, json_id AS functionroomid, staging_id, staged_at,
        json_content AS staged_content
    FROM staging_records
    WHERE json_type = 'F' AND property_code IS NOT NULL AND json_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY property_code, json_id ORDER BY staged_at DESC, staging_id DESC) = 1
)
SELECT propertycode, functionroomid,
    CASE WHEN staging_id IS NULL THEN 'not_staged'
        WHEN record_id IS NULL THEN 'unknown_room'
        WHEN staged_content = json_content THEN 'in_sync'
        ELSE 'outdated'
    END AS drift,
    staging_id, staged_at, extracted_at
FROM staged
FULL JOIN current_rooms USING (propertycode, functionroomid)

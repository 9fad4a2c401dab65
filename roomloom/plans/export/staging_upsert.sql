-- The staging table after the newest record of every room has been merged into it.
WITH survivors AS (
    SELECT * FROM staging_records
    QUALIFY json_type || property_code || json_id IS NULL OR row_number() OVER (
        PARTITION BY json_type, property_code, json_id ORDER BY staged_at DESC, staging_id DESC) = 1
), incoming AS (
    SELECT * FROM exported_records SEMI JOIN current_deliveries USING (record_id)
)
SELECT staging_id, json_type, sync_type, property_code, json_id, json_content, status, create_id,
    update_id, uuid, 'kept' AS merge_action
FROM survivors
ANTI JOIN incoming USING (json_type, property_code, json_id)
UNION ALL
SELECT staging_id, json_type, i.sync_type, property_code, json_id, i.json_content, i.status,
    if(staging_id IS NULL, i.create_id, s.create_id), i.update_id, i.uuid,
    if(staging_id IS NULL, 'inserted', 'updated')
FROM incoming i
LEFT JOIN survivors s USING (json_type, property_code, json_id)

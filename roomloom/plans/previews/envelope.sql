-- Every room record as a row of the staging table.
SELECT record_id, JSON_TYPE AS json_type, SYNC_TYPE AS sync_type, PROPERTY_CODE AS property_code,
    JSON_ID AS json_id, JSON_CONTENT AS json_content, STATUS AS status, CREATE_ID AS create_id,
    UPDATE_ID AS update_id, UUID AS uuid
FROM exported_records

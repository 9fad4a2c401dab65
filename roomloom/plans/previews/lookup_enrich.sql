-- The uuid and sync type of every room record.
SELECT record_id, run_id, PROPERTY_CODE AS propertycode, JSON_ID AS functionroomid, UUID AS uuid,
    SYNC_TYPE AS sync_type
FROM record_envelopes

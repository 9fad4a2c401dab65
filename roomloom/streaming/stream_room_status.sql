-- The newest status and window of every room.
SELECT propertycode, functionroomid, record_id, run_id, extracted_at, status, statusCode,
    startdatetime, enddatetime
FROM current_deliveries

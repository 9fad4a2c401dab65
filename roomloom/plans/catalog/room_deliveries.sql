-- The last typed record of every room in every known run, with the run's times.
SELECT r.* RENAME (functionRoomId AS functionroomid), extracted_at, arrived_at
FROM type_rooms r
JOIN export_runs USING (run_id)
WHERE propertycode IS NOT NULL AND functionRoomId IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY run_id, propertycode, functionRoomId)

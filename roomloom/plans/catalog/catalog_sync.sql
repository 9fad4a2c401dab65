-- Every room with the first full sync of its property that came after its newest delivery.
WITH full_syncs AS (
    SELECT DISTINCT propertycode, run_id, extracted_at
    FROM room_deliveries
    JOIN run_parameters USING (run_id, propertycode)
    WHERE sync_type = 'FULL'
)
SELECT c.propertycode, functionroomid, record_id, c.run_id, f.run_id IS NOT NULL AS is_retired,
    f.run_id AS retired_run_id, f.extracted_at AS retired_at
FROM current_deliveries c
LEFT JOIN full_syncs f
    ON f.propertycode = c.propertycode AND (f.extracted_at, f.run_id) > (c.extracted_at, c.run_id)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY f.extracted_at, f.run_id) = 1

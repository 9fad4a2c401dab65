-- The cells that differ from those of the room's delivery before.
SELECT c.propertycode, c.functionroomid, c.run_id, column_name,
    lag(c.run_id) OVER cell AS previous_run_id, extracted_at AS changed_at,
    lag(text) OVER cell AS old_value, text AS new_value
FROM room_cells c
JOIN room_deliveries USING (record_id)
WINDOW cell AS (
    PARTITION BY c.propertycode, c.functionroomid, column_name ORDER BY extracted_at, c.run_id)
QUALIFY previous_run_id IS NOT NULL AND old_value IS DISTINCT FROM new_value

-- The records that the published folders finally hold.
SELECT folder, r.* EXCLUDE run_id FROM export_folders JOIN room_export r USING (run_id)

-- The staging records of all runs.
SELECT * EXCLUDE record_id FROM exported_records

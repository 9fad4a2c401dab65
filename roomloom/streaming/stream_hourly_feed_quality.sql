-- The room records and their faults by hour of extraction.
SELECT date_trunc('hour', extracted_at) AS hour_start, count(*) AS record_count,
    count(*) FILTER (propertycode IS NULL OR functionRoomId IS NULL) AS missing_keys,
    count(*) FILTER ((areaInSquareFeet > 0) IS NOT TRUE) AS without_area,
    count(*) FILTER (arrived_at > extracted_at + INTERVAL 1 HOUR) AS late_records
FROM type_rooms
JOIN export_runs USING (run_id)
GROUP BY ALL

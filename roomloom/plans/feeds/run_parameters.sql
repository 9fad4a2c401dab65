-- The last uuid and sync type that each run gives for each of its codes.
SELECT run_id, propertycode,
    last(uuid ORDER BY place) FILTER (uuid IS NOT NULL) AS uuid,
    last(sync_type ORDER BY place) FILTER (sync_type IS NOT NULL) AS sync_type
FROM listed_codes
GROUP BY run_id, propertycode

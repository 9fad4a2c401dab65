-- The freshness and punctuality of every listed property's runs.
WITH syncs AS (
    SELECT p.*, extracted_at, arrived_at,
        lag(extracted_at) OVER (PARTITION BY propertycode ORDER BY extracted_at) AS extracted_before
    FROM run_parameters p
    JOIN export_runs USING (run_id)
    WHERE propertycode != ''
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM syncs o
        WHERE o.propertycode = s.propertycode
            AND o.extracted_at > s.extracted_at AND o.arrived_at < s.arrived_at
    ) AS overtaken
    FROM syncs s
)
SELECT propertycode, count(*) AS run_count, count(*) FILTER (overtaken) AS overtaken_runs,
    max(date_sub('second', extracted_at, arrived_at)) AS max_lag_seconds,
    max(date_sub('second', extracted_before, extracted_at)) AS max_gap_seconds,
    max(extracted_at) FILTER (sync_type = 'FULL') AS last_full_at,
    date_sub('second', max(extracted_at), (SELECT max(extracted_at) FROM export_runs))
        AS stale_seconds
FROM judged
GROUP BY propertycode

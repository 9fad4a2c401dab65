-- The numbered records of the latest files of the runs whose three feeds are all sound.
WITH accepted AS (
    SELECT file_id FROM validate_deliveries
    QUALIFY bool_and(verdict = 'ok') OVER (PARTITION BY run_id)
)
SELECT row_number() OVER (ORDER BY r) AS record_id, r.*
FROM read_feed_files r
SEMI JOIN accepted USING (file_id)

-- What a sweep makes of every inbox file, and what the folder of a consumed one holds of its run.
WITH fates AS (
    SELECT run_id,
        CASE WHEN bool_or(verdict IN ('empty_file', 'missing_columns')) THEN 'rejected'
            WHEN bool_or(verdict = 'missing_file' OR extracted_at IS NULL) THEN 'waiting'
            ELSE 'consumed'
        END AS fate
    FROM validate_deliveries
    LEFT JOIN export_runs USING (run_id)
    GROUP BY run_id
), sizes AS (
    SELECT run_id, count(*) AS records, sum(strlen(JSON_CONTENT))::BIGINT AS bytes
    FROM room_export_from_files
    GROUP BY run_id
), named AS (
    SELECT run_id, arrived_at,
        'output/function_' || split_part(uuid, ',', 1) || strftime(arrived_at, '_%b-%d-%y')
            AS folder
    FROM export_runs
    JOIN fates USING (run_id)
    WHERE fate = 'consumed'
), published AS (
    SELECT run_id, folder, coalesce(records, 0) AS records, coalesce(bytes, 0) AS bytes,
        row_number() OVER (PARTITION BY folder ORDER BY arrived_at DESC, run_id DESC) = 1 AS owns
    FROM named
    LEFT JOIN sizes USING (run_id)
), judged AS (
    SELECT f.file_id, f.run_id, f.feed,
        CASE WHEN f.feed NOT IN ('rooms', 'components', 'setups') THEN 'ignored'
            WHEN chosen.file_id IS NULL THEN 'superseded'
            ELSE fate
        END AS disposition
    FROM inbox_files f
    JOIN fates USING (run_id)
    LEFT JOIN validate_deliveries chosen ON chosen.file_id = f.file_id
)
SELECT judged.*, folder, records * owns::INT AS published_records,
    bytes * owns::INT AS published_bytes
FROM judged
LEFT JOIN published ON published.run_id = judged.run_id AND disposition = 'consumed'

-- Every published folder with its surviving run and the size of its file.
WITH sizes AS (
    SELECT run_id, count(*) AS record_count, sum(json_size)::BIGINT AS content_bytes
    FROM room_documents
    GROUP BY run_id
), named AS (
    SELECT *,
        'output/function_' || split_part(uuid, ',', 1) || strftime(arrived_at, '_%b-%d-%y')
            AS folder
    FROM export_runs
    JOIN sizes USING (run_id)
)
SELECT folder, run_id, count(*) OVER (PARTITION BY folder) - 1 AS runs_replaced,
    record_count, content_bytes
FROM named
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY arrived_at DESC, run_id DESC) = 1

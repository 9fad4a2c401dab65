-- When every run had its first file and when it had all three feeds.
WITH firsts AS (
    SELECT run_id, feed, count(*) AS files, min(arrived_at) AS arrived_at
    FROM inbox_files
    WHERE feed IN ('rooms', 'components', 'setups')
    GROUP BY ALL
), per_run AS (
    SELECT run_id, sum(files)::BIGINT AS file_count, min(arrived_at) AS first_file_at,
        if(count(*) = 3, max(arrived_at), NULL) AS ready_at, list(feed) AS present
    FROM firsts
    GROUP BY run_id
)
SELECT * EXCLUDE present,
    list_filter(['components', 'rooms', 'setups'], lambda feed: NOT list_contains(present, feed))
        .list_aggregate('string_agg', ',') AS missing_feeds,
    CASE WHEN ready_at IS NULL THEN 'incomplete'
        WHEN ready_at > first_file_at + INTERVAL 1 HOUR THEN 'slow'
        ELSE 'ready'
    END AS readiness
FROM per_run

-- Control totals for every run that has any feed row.
WITH feed_rows AS (
    SELECT feed, run_id, parents FROM child_parents
    UNION ALL BY NAME
    SELECT 'rooms' AS feed, run_id, 'Unknown' IN (UUID, SYNC_TYPE) AS is_unknown
    FROM record_envelopes
)
SELECT run_id,
    count(*) FILTER (feed = 'rooms') AS room_rows,
    count(*) FILTER (feed = 'setups') AS setup_rows,
    count(*) FILTER (feed = 'components') AS component_rows,
    count(*) FILTER (feed = 'setups' AND parents = 0) AS orphan_setups,
    count(*) FILTER (feed = 'components' AND parents = 0) AS orphan_components,
    sum(if(feed = 'setups', parents, 0))::BIGINT AS nested_setups,
    sum(if(feed = 'components', parents, 0))::BIGINT AS nested_components,
    count(*) FILTER (is_unknown) AS unknown_records
FROM feed_rows
GROUP BY run_id

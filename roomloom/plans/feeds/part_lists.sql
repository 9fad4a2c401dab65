-- The sorted components of every room key, and under `by_id` those of every room id of a run.
SELECT run_id, propertycode, functionroomid, grouping(propertycode) = 1 AS by_id,
    list(item ORDER BY basefunctionroomid NULLS FIRST, basefunctionroomname NULLS FIRST) AS items,
    '[' || string_agg(item_json, ','
        ORDER BY basefunctionroomid NULLS FIRST, basefunctionroomname NULLS FIRST) || ']'
        AS items_json
FROM part_items
GROUP BY run_id, functionroomid, ROLLUP (propertycode)

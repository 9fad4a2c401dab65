-- The raw rooms after the override rules.
SELECT record_id, run_id, coalesce(
    patch[[alias(COLUMNS(feed.* EXCLUDE (record_id, run_id))),
        COLUMNS(feed.* EXCLUDE (record_id, run_id))]],
    [COLUMNS(feed.* EXCLUDE (record_id, run_id))]
)[1] AS '\0'
FROM room_headers feed
LEFT JOIN rule_patches ON scope = propertycode

-- The raw components after the override rules.
SELECT run_id, coalesce(
    patch[[alias(COLUMNS(feed.* EXCLUDE (run_id))),
        COLUMNS(feed.* EXCLUDE (run_id))]],
    [COLUMNS(feed.* EXCLUDE (run_id))]
)[1] AS '\0'
FROM room_components feed
LEFT JOIN rule_patches ON scope = propertycode

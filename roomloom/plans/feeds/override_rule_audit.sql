-- What every override rule still does.
WITH usable AS (
    SELECT * FROM override_rules
    WHERE propertycode IS NOT NULL AND old_value IS NOT NULL
        AND column_name IN (SELECT unnest(required) FROM feed_columns WHERE feed = 'rooms')
), judged AS (
    SELECT rule_id,
        (SELECT max(u.rule_id) FROM usable u WHERE u.propertycode = r.propertycode
            AND u.column_name = r.column_name AND u.old_value = r.old_value) AS winning_rule_id,
        (SELECT count(*) FROM apply_override_rules h WHERE h.rule_id = r.rule_id) AS cell_count,
        EXISTS (SELECT 1 FROM usable u WHERE u.propertycode = r.propertycode
            AND u.column_name = r.column_name AND u.old_value = r.new_value
            AND r.new_value != r.old_value) AS has_follower
    FROM override_rules r
)
SELECT rule_id,
    CASE WHEN winning_rule_id IS NULL THEN 'unusable'
        WHEN winning_rule_id != rule_id THEN 'superseded'
        WHEN cell_count = 0 THEN 'unused'
        ELSE 'active'
    END AS verdict,
    winning_rule_id, cell_count, has_follower AND winning_rule_id IS NOT NULL AS looks_chained
FROM judged

-- The raw cells that a rule hits, with the winning rule.
WITH cells AS (
    UNPIVOT (SELECT propertycode AS scope, * FROM room_headers)
    ON COLUMNS(* EXCLUDE (scope, record_id, run_id)) INTO NAME column_name VALUE old_value
)
SELECT record_id, column_name, rule_id, old_value, new_value
FROM cells
JOIN override_rules USING (column_name, old_value)
WHERE scope = propertycode
QUALIFY rule_id = max(rule_id) OVER (PARTITION BY record_id, column_name)

-- For each property, a map from a column and an old value to a list of the winning new value.
WITH winners AS (
    SELECT * FROM override_rules
    WHERE column_name IS NOT NULL AND old_value IS NOT NULL
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY propertycode, column_name, old_value)
)
SELECT propertycode AS scope,
    map_from_entries(list(([column_name, old_value], [new_value]))) AS patch
FROM winners
GROUP BY scope

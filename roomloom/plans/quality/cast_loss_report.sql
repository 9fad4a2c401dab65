-- The raw numbers and flags that typing loses or alters.
WITH typed AS (
    SELECT *, CASE
        WHEN regexp_matches(column_name, '(feet|meters)$') THEN as_float IS NULL
        WHEN regexp_matches(column_name, '(occupancy|capacity)$') THEN as_int IS NULL
        WHEN column_name IN ('combinationfunctionroom', 'shareable') THEN as_boolean IS NULL
    END AS is_lost
    FROM feed_cells
    JOIN lenient_readings USING (text)
)
SELECT column_name, raw_value, if(is_lost, 'lost', 'altered') AS outcome, count(*) AS cell_count,
    count(DISTINCT property) AS property_count
FROM typed
WHERE is_lost OR (NOT is_lost AND regexp_matches(raw_value, '[{}\[\]\\|;<>?/^]'))
GROUP BY ALL

-- Every text cell of the three feeds, raw and cleansed.
WITH flat AS (
    SELECT to_json(raw) AS raw_json, propertycode AS property, * EXCLUDE (raw, record_id, run_id)
    FROM cleansed_feeds
), cells AS (
    SELECT * FROM flat UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS(* EXCLUDE (raw_json, property, feed)))
    )
)
SELECT feed, property, column_name, raw_json ->> column_name AS raw_value, text
FROM cells
JOIN feed_columns USING (feed)
WHERE list_contains(required, column_name)

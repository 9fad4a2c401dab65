-- What cleansing does to every column of the feeds.
WITH commonest AS (
    SELECT feed, column_name, text AS top_value, count(text) AS times
    FROM feed_cells
    GROUP BY feed, column_name, text
    QUALIFY row_number() OVER (PARTITION BY feed, column_name ORDER BY times DESC, text) = 1
)
SELECT feed, column_name, count(c.feed) AS row_count, row_count - count(raw_value) AS raw_nulls,
    count(raw_value) - count(text) AS nulled, count(*) FILTER (text != raw_value) AS changed,
    count(DISTINCT text) AS distinct_values, max(length(raw_value)) AS max_length,
    top_value, coalesce(times, 0) AS top_count
FROM (SELECT feed, unnest(required) AS column_name FROM feed_columns)
LEFT JOIN feed_cells c USING (feed, column_name)
LEFT JOIN commonest USING (feed, column_name)
GROUP BY feed, column_name, top_value, times

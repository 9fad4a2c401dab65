-- Every readable validity bound, with its day, its exact second and the days beside it.
WITH bounds AS (
    SELECT DISTINCT unnest([startdatetime, enddatetime]) AS bound FROM type_rooms
), dated AS (
    SELECT bound, try_cast(left(bound, 10) AS DATE) AS day
    FROM bounds
    WHERE regexp_full_match(bound,
        '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d([.]\d+)?)?)?')
)
SELECT bound, day,
    left(bound, 10) || 'T' || CASE length(bound)
        WHEN 10 THEN '00:00:00' WHEN 16 THEN right(bound, 5) || ':00' ELSE substr(bound, 12, 8)
    END AS exact,
    (day - 1)::VARCHAR AS day_before,
    if(year(day + 1) > 9999, '+', '') || (day + 1)::VARCHAR AS day_after
FROM dated
WHERE day IS NOT NULL

-- Every property's totals from the newest delivery of each room up to each month's end.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(extracted_at)), max(extracted_at), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM room_deliveries
), standing AS (
    SELECT *, min(extracted_at) OVER room_month >= month_start AS is_new
    FROM months
    JOIN room_deliveries ON extracted_at < month_start + INTERVAL 1 MONTH
    WINDOW room_month AS (PARTITION BY propertycode, functionroomid, month_start)
    QUALIFY row_number() OVER (room_month ORDER BY extracted_at DESC, run_id DESC) = 1
)
SELECT propertycode, month_start, count(*) AS room_count, count(*) FILTER (is_new) AS new_rooms,
    count(*) FILTER (statusCode IS DISTINCT FROM 'AV') AS non_av_rooms,
    sum(if(maximumOccupancy > 0, maximumOccupancy, 0))::BIGINT AS total_occupancy
FROM standing
GROUP BY ALL

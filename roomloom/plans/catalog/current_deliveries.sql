-- The newest delivery of every room, with the number of its deliveries and the time of the first.
SELECT *, count(*) OVER room AS delivery_count, min(extracted_at) OVER room AS first_extracted_at
FROM room_deliveries
WINDOW room AS (PARTITION BY propertycode, functionroomid)
QUALIFY row_number() OVER (room ORDER BY extracted_at DESC, run_id DESC) = 1

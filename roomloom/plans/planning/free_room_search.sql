-- Every property's three tightest rooms for 80 guests from 12 through 14 November 2024.
WITH closed AS (
    SELECT * FROM merged_periods
    WHERE starts <= TIMESTAMP '2024-11-14 23:59:59' AND ends >= TIMESTAMP '2024-11-12 00:00:00'
), fitting AS (
    SELECT propertycode, functionroomid, setup_name, capacity
    FROM current_deliveries
    JOIN type_setups USING (run_id, propertycode, functionroomid)
    ANTI JOIN closed USING (run_id, propertycode, functionroomid)
    WHERE capacity >= 80
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY capacity, setup_name NULLS LAST) = 1
)
SELECT propertycode,
    row_number() OVER (PARTITION BY propertycode ORDER BY capacity, functionroomid)::INTEGER
        AS choice_no,
    functionroomid, setup_name, capacity
FROM fitting
QUALIFY choice_no <= 3

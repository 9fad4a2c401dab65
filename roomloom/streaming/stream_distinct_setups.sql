-- Every different setup of every room.
SELECT DISTINCT * EXCLUDE run_id
FROM type_setups
WHERE propertycode IS NOT NULL AND functionroomid IS NOT NULL

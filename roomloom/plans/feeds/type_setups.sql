-- The cleansed and typed setups.
SELECT run_id, propertycode, functionroomid, functionroomsetuptypename AS setup_name,
    functionroomdescription AS setup_description, as_int AS capacity
FROM cleansed_feeds
LEFT JOIN lenient_readings ON text = setuptypecapacity
WHERE feed = 'setups'

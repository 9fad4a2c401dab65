-- Every setup and component row with the number of room rows to which it is attached.
SELECT feed, run_id, propertycode, functionroomid, (
    SELECT count(*) FROM cleanse_rooms r
    WHERE r.run_id = c.run_id AND r.propertycode = c.propertycode
        AND r.functionroomid = c.functionroomid
) AS parents
FROM cleansed_feeds c
WHERE feed != 'rooms'

-- Every room record with the periods of each record of its run that has its id.
SELECT r.record_id, run_id, propertycode, functionroomid, items_json AS functionRoomOOO
FROM cleanse_rooms r
LEFT JOIN period_lists USING (run_id, functionroomid)

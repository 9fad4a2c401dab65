-- The typed rooms with their three lists and without their bounds.
SELECT r.* EXCLUDE (startdatetime, enddatetime),
    setups AS functionRoomSetupTypes, parts AS functionRoomParts, periods AS functionRoomOOO
FROM type_rooms r
JOIN room_lists USING (record_id)

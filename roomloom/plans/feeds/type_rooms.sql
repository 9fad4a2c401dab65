-- The cleansed rooms, renamed and typed, with their defaults.
SELECT record_id, run_id, propertycode, functionroomid AS functionRoomId, abbreviation, description,
    coalesce(r.functionroomname, r.functionroomid) AS functionRoomName,
    if(r.areainsquarefeet IS NULL, 0, area.as_float) AS areaInSquareFeet,
    if(r.lengthinfeet IS NULL, 0, len.as_float) AS lengthInFeet,
    if(r.widthinfeet IS NULL, 0, width.as_float) AS widthInFeet,
    metric_area.as_float AS arealnSquareMeters,
    metric_len.as_float AS lengthInMeters,
    metric_width.as_float AS widthInMeters,
    fewest.as_int AS minimumOccupancy,
    most.as_int AS maximumOccupancy,
    best.as_int AS optimalOccupancy,
    status,
    statuscode AS statusCode,
    combined.as_boolean AS combinationFunctionRoom,
    shared.as_boolean AS shareable,
    coalesce(r.startdatetime, '1900-01-01T00:00:00') AS startdatetime,
    if(r.enddatetime NOT IN ('2099-12-31', '2199-12-31'), r.enddatetime, '9999-12-31T23:59:59')
        AS enddatetime
FROM cleanse_rooms r
LEFT JOIN lenient_readings area ON area.text = r.areainsquarefeet
LEFT JOIN lenient_readings len ON len.text = r.lengthinfeet
LEFT JOIN lenient_readings width ON width.text = r.widthinfeet
LEFT JOIN lenient_readings metric_area ON metric_area.text = r.areainsquaremeters
LEFT JOIN lenient_readings metric_len ON metric_len.text = r.lengthinmeters
LEFT JOIN lenient_readings metric_width ON metric_width.text = r.widthinmeters
LEFT JOIN lenient_readings fewest ON fewest.text = r.minimumoccupancy
LEFT JOIN lenient_readings most ON most.text = r.maxmumoccupancy
LEFT JOIN lenient_readings best ON best.text = r.optimaloccupancy
LEFT JOIN lenient_readings combined ON combined.text = r.combinationfunctionroom
LEFT JOIN lenient_readings shared ON shared.text = r.shareable

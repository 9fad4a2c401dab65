-- Every reason for which a room record is held back.
WITH judged AS (
    SELECT record_id, run_id, unnest([
        if(propertycode IS NULL, 'no_property', NULL),
        if(functionRoomId IS NULL, 'no_room_id', NULL),
        if(extracted_at IS NULL, 'unknown_run', NULL),
        if(opening.day IS NULL OR closing.day IS NULL, 'unreadable_date', NULL),
        if(closing.day < opening.day, 'reversed_window', NULL),
        if(areaInSquareFeet < 0 OR lengthInFeet < 0 OR widthInFeet < 0 OR arealnSquareMeters < 0
            OR lengthInMeters < 0 OR widthInMeters < 0 OR minimumOccupancy < 0
            OR maximumOccupancy < 0 OR optimalOccupancy < 0, 'negative_number', NULL),
        if(minimumOccupancy > optimalOccupancy OR optimalOccupancy > maximumOccupancy
            OR minimumOccupancy > maximumOccupancy, 'occupancy_order', NULL)
    ]) AS reason
    FROM type_rooms
    LEFT JOIN export_runs USING (run_id)
    LEFT JOIN bound_readings opening ON opening.bound = startdatetime
    LEFT JOIN bound_readings closing ON closing.bound = enddatetime
)
SELECT * FROM judged WHERE reason IS NOT NULL

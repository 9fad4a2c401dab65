-- The measures that differ by more than 5% from what the others imply.
WITH tests AS (
    SELECT record_id, propertycode, functionRoomId AS functionroomid,
        unnest(['area_feet', 'area_metric', 'length_metric', 'width_metric']) AS test_name,
        unnest([areaInSquareFeet, arealnSquareMeters, lengthInMeters, widthInMeters])::DOUBLE
            AS stated,
        unnest([lengthInFeet, areaInSquareFeet, lengthInFeet, widthInFeet])::DOUBLE AS basis,
        unnest([widthInFeet::DOUBLE, 0.09290304, 0.3048, 0.3048]) AS factor
    FROM type_rooms
)
SELECT record_id, propertycode, functionroomid, test_name, stated, basis * factor AS expected
FROM tests
WHERE stated > 0 AND basis > 0 AND factor > 0 AND isfinite(greatest(stated, basis, factor))
    AND 20 * abs(stated - expected) > expected

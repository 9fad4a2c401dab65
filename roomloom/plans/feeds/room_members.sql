-- The JSON text of the members of a document that come from the room record itself.
WITH printed AS (
    SELECT *, list_transform(
        [areaInSquareFeet, lengthInFeet, widthInFeet, arealnSquareMeters, lengthInMeters,
            widthInMeters],
        lambda x: CASE
            WHEN isinf(x) THEN if(x > 0, '"Infinity"', '"-Infinity"')
            WHEN x = 0 OR (abs(x) >= 0.001::DOUBLE AND abs(x) < 1e7) THEN x::VARCHAR
            WHEN x IS NOT NULL THEN regexp_replace(
                list_filter(
                    list_transform(range(1, 9), lambda n: printf('%.' || n || 'e', x::DOUBLE)),
                    lambda candidate: try_cast(candidate AS FLOAT) = x
                )[1], 'e\+?(-?)0*', 'E\1')
        END) AS measure
    FROM type_rooms
)
SELECT record_id, run_id, propertycode, functionRoomId AS functionroomid, nullif(concat_ws(',',
    '"functionRoomId":' || to_json(printed.functionRoomId),
    '"abbreviation":' || to_json(abbreviation),
    '"description":' || to_json(description),
    '"functionRoomName":' || to_json(functionRoomName),
    '"areaInSquareFeet":' || measure[1],
    '"lengthInFeet":' || measure[2],
    '"widthInFeet":' || measure[3],
    '"arealnSquareMeters":' || measure[4],
    '"lengthInMeters":' || measure[5],
    '"widthInMeters":' || measure[6],
    '"minimumOccupancy":' || minimumOccupancy,
    '"maximumOccupancy":' || maximumOccupancy,
    '"optimalOccupancy":' || optimalOccupancy,
    '"status":' || to_json(status),
    '"combinationFunctionRoom":' || combinationFunctionRoom,
    '"shareable":' || shareable), '') AS members
FROM printed

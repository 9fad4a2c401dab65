-- Where the arguments of a run disagree with its rooms.
WITH delivered AS (
    SELECT run_id, propertycode, count(*) AS records
    FROM cleanse_rooms
    WHERE propertycode IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT p.*, count(*) AS positions
    FROM run_parameters p
    JOIN listed_codes USING (run_id, propertycode)
    WHERE run_id IN (SELECT run_id FROM room_headers)
    GROUP BY ALL
), judged AS (
    SELECT run_id, propertycode, unnest([
        if(positions IS NULL, 'not_listed', NULL),
        if(records IS NULL, 'no_rooms', NULL),
        if(positions > 1, 'repeated_code', NULL),
        if(positions > 0 AND coalesce(uuid, '') = '', 'no_uuid', NULL),
        if(positions > 0 AND coalesce(sync_type, '') = '', 'no_sync_type', NULL)
    ]) AS finding, coalesce(records, 0) AS room_rows
    FROM delivered
    FULL JOIN listed USING (run_id, propertycode)
)
SELECT * FROM judged WHERE finding IS NOT NULL

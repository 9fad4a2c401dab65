-- Every current room's greatest capacity in each layout.
WITH layouts AS (
    SELECT *, lower(regexp_replace(coalesce(setup_name, ''), '[^A-Za-z]', '', 'g')) AS layout
    FROM type_setups
    WHERE capacity > 0
)
SELECT propertycode, functionroomid, functionRoomName AS room_name,
    max(capacity) FILTER (layout IN ('theatre', 'theater')) AS theatre,
    max(capacity) FILTER (layout = 'banquet') AS banquet,
    max(capacity) FILTER (layout = 'classroom') AS classroom,
    max(capacity) FILTER (layout = 'reception') AS reception,
    max(capacity) FILTER (layout = 'ushape') AS ushape,
    max(capacity) FILTER (layout = 'conference') AS conference,
    max(capacity) FILTER (layout NOT IN
        ('theatre', 'theater', 'banquet', 'classroom', 'reception', 'ushape', 'conference'))
        AS other_layouts
FROM current_deliveries
LEFT JOIN layouts USING (run_id, propertycode, functionroomid)
GROUP BY ALL

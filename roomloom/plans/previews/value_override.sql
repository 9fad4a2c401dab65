-- The raw identifiers after the scoped override.
SELECT record_id, propertycode,
    if(propertycode = 'CHAMP' AND functionroomid = ' SS8', 'XSS8', functionroomid)
        AS functionroomid,
    if(propertycode = 'CHAMP' AND abbreviation = ' SS8', 'XSS8', abbreviation) AS abbreviation
FROM room_headers

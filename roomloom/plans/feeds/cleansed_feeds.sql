-- The rows of all three feeds after cleansing, each with its raw values in the struct `raw`.
-- `base_id` is the base room's id cleansed like a room id.
WITH stacked AS (
    SELECT 'rooms' AS feed, * FROM room_headers
    UNION ALL BY NAME
    SELECT 'components' AS feed, *, basefunctionroomid AS base_id FROM room_components
    UNION ALL BY NAME
    SELECT 'setups' AS feed, * FROM room_setups
), corrected AS (
    SELECT stacked AS raw, * EXCLUDE (feed, record_id, run_id) REPLACE (
        if(propertycode = 'CHAMP' AND functionroomid = ' SS8', 'XSS8', functionroomid)
            AS functionroomid,
        if(propertycode = 'CHAMP' AND abbreviation = ' SS8', 'XSS8', abbreviation) AS abbreviation,
        if(propertycode = 'CHAMP' AND base_id = ' SS8', 'XSS8', base_id) AS base_id
    )
    FROM stacked
), single_line AS (
    SELECT raw, regexp_replace(COLUMNS(* EXCLUDE raw), '[\r\n]', '', 'g') FROM corrected
), unreserved AS (
    SELECT raw,
        regexp_replace(COLUMNS(['functionroomid', 'abbreviation', 'base_id']),
            '\\(\\*)|[{}\[\]|;<>?/^]', '%\1', 'g'),
        regexp_replace(COLUMNS(* EXCLUDE (raw, functionroomid, abbreviation, base_id)),
            '\\(\\*)|[{}\[\]|;<>?/^]', '\1', 'g')
    FROM single_line
)
SELECT raw, raw.feed, raw.record_id, raw.run_id,
    nullif(nullif(trim(COLUMNS(* EXCLUDE raw), ' '), ''), '(null)')
FROM unreserved

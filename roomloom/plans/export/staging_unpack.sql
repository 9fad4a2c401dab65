-- The verdict on every staged room record and the main values of its document.
-- DuckDB tolerates trailing commas, NaN and Infinity, so these are looked for outside of strings.
WITH checked AS (
    SELECT *, CASE
        WHEN json_valid(json_content) AND regexp_matches(json_content, '^\s*\{')
            AND NOT regexp_matches(
            regexp_replace(json_content, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
        THEN json_content
    END AS doc
    FROM staging_records
    WHERE json_type = 'F'
)
SELECT staging_id,
    CASE WHEN json_content IS NULL THEN 'missing'
        WHEN doc IS NULL THEN 'malformed'
        WHEN (doc ->> 'functionRoomId') IS DISTINCT FROM json_id THEN 'id_mismatch'
        ELSE 'ok'
    END AS verdict,
    doc ->> 'functionRoomId' AS room_id,
    doc ->> 'functionRoomName' AS room_name,
    (doc ->> 'areaInSquareFeet')::FLOAT AS area_sq_ft,
    (doc ->> 'maximumOccupancy')::INTEGER AS max_occupancy,
    len(json_extract(doc, '$.functionRoomSetupTypes[*]'))::INTEGER AS setup_count,
    len(json_extract(doc, '$.functionRoomParts[*]'))::INTEGER AS component_count,
    len(json_extract(doc, '$.functionRoomOOO[*]'))::INTEGER AS period_count,
    list_max((doc ->> '$.functionRoomSetupTypes[*].setUpTypeCapacity')::INTEGER[]) AS max_capacity
FROM checked

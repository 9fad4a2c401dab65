-- Every version of every room's document.
WITH marked AS (
    SELECT d.*, json_content, json_content IS DISTINCT FROM lag(json_content) OVER (
        PARTITION BY d.propertycode, d.functionroomid ORDER BY extracted_at, d.run_id) AS opens
    FROM room_deliveries d
    JOIN room_documents USING (record_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY propertycode, functionroomid ORDER BY extracted_at, run_id)::INTEGER
            AS version_no
    FROM marked
)
SELECT propertycode, functionroomid, version_no, any_value(run_id) FILTER (opens) AS run_id,
    min(extracted_at) AS valid_from,
    lead(min(extracted_at)) OVER (PARTITION BY propertycode, functionroomid ORDER BY version_no)
        AS valid_to,
    count(*) AS delivery_count, json_content
FROM numbered
GROUP BY propertycode, functionroomid, version_no, json_content

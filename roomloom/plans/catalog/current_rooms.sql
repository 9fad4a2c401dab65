-- The catalogue of every room's newest document.
SELECT c.propertycode, c.functionroomid, record_id, c.run_id, extracted_at, json_content,
    delivery_count, first_extracted_at
FROM current_deliveries c
JOIN room_documents USING (record_id)

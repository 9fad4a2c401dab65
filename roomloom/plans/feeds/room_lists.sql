-- The three lists of every room record, as values and as JSON text.
SELECT r.record_id, r.run_id, r.propertycode, r.functionroomid,
    s.items AS setups, c.items AS parts, p.items AS periods,
    s.items_json AS setups_json, c.items_json AS parts_json, p.items_json AS periods_json
FROM cleanse_rooms r
JOIN period_lists p USING (record_id)
LEFT JOIN setup_lists s ON NOT s.by_id
    AND s.run_id = r.run_id AND s.propertycode = r.propertycode
    AND s.functionroomid = r.functionroomid
LEFT JOIN part_lists c ON NOT c.by_id
    AND c.run_id = r.run_id AND c.propertycode = r.propertycode
    AND c.functionroomid = r.functionroomid

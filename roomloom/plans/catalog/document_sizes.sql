-- The sizes of every property's documents.
SELECT propertycode, count(*) AS document_count, sum(json_size)::BIGINT AS total_bytes,
    list(json_size ORDER BY json_size)[(count(*) + 1) // 2] AS median_bytes,
    list(json_size ORDER BY json_size)[(99 * count(*) + 99) // 100] AS p99_bytes,
    max(json_size) AS max_bytes,
    first(record_id ORDER BY json_size DESC, record_id) AS largest_record_id
FROM room_documents
GROUP BY propertycode

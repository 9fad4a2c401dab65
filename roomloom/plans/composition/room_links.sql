-- The distinct links from a combined room to a base room.
SELECT DISTINCT run_id, propertycode, functionroomid, base_id
FROM cleansed_feeds
WHERE feed = 'components' AND propertycode || functionroomid || base_id IS NOT NULL

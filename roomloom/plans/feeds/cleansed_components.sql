-- The components feed after cleansing.
SELECT run_id, propertycode, functionroomid, basefunctionroomid, basefunctionroomname
FROM cleansed_feeds
WHERE feed = 'components'

-- The cleansed room ids that stand for more than one raw id.
SELECT run_id, propertycode, functionroomid,
    list_sort(list(DISTINCT raw.functionroomid)) AS raw_ids,
    if(count(DISTINCT trim(regexp_replace(raw.functionroomid, '[\r\n]', '', 'g'), ' ')) = 1,
        'spacing', 'masking') AS cause,
    count(*) AS row_count, count(DISTINCT functionroomname) AS name_count
FROM cleansed_feeds
WHERE feed = 'rooms' AND propertycode IS NOT NULL AND functionroomid IS NOT NULL
GROUP BY run_id, propertycode, functionroomid
HAVING count(DISTINCT raw.functionroomid) > 1

-- The rooms feed after cleansing.
SELECT record_id, run_id, propertycode, functionroomid, abbreviation, description, functionroomname,
    areainsquarefeet, lengthinfeet, widthinfeet, areainsquaremeters, lengthinmeters, widthinmeters,
    minimumoccupancy, maxmumoccupancy, optimaloccupancy, status, statuscode,
    combinationfunctionroom, shareable, startdatetime, enddatetime
FROM cleansed_feeds
WHERE feed = 'rooms'

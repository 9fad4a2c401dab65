-- The data records of all inbox files, with columns found through each file's header.
SELECT file_id, run_id, feed,
    fields[list_position(header, 'propertycode')] AS propertycode,
    fields[list_position(header, 'functionroomid')] AS functionroomid,
    fields[list_position(header, 'abbreviation')] AS abbreviation,
    fields[list_position(header, 'description')] AS description,
    fields[list_position(header, 'functionroomname')] AS functionroomname,
    fields[list_position(header, 'areainsquarefeet')] AS areainsquarefeet,
    fields[list_position(header, 'lengthinfeet')] AS lengthinfeet,
    fields[list_position(header, 'widthinfeet')] AS widthinfeet,
    fields[list_position(header, 'areainsquaremeters')] AS areainsquaremeters,
    fields[list_position(header, 'lengthinmeters')] AS lengthinmeters,
    fields[list_position(header, 'widthinmeters')] AS widthinmeters,
    fields[list_position(header, 'minimumoccupancy')] AS minimumoccupancy,
    fields[list_position(header, 'maxmumoccupancy')] AS maxmumoccupancy,
    fields[list_position(header, 'optimaloccupancy')] AS optimaloccupancy,
    fields[list_position(header, 'status')] AS status,
    fields[list_position(header, 'statuscode')] AS statuscode,
    fields[list_position(header, 'combinationfunctionroom')] AS combinationfunctionroom,
    fields[list_position(header, 'shareable')] AS shareable,
    fields[list_position(header, 'startdatetime')] AS startdatetime,
    fields[list_position(header, 'enddatetime')] AS enddatetime,
    fields[list_position(header, 'basefunctionroomid')] AS basefunctionroomid,
    fields[list_position(header, 'basefunctionroomname')] AS basefunctionroomname,
    fields[list_position(header, 'functionroomsetuptypename')] AS functionroomsetuptypename,
    fields[list_position(header, 'functionroomdescription')] AS functionroomdescription,
    fields[list_position(header, 'setuptypecapacity')] AS setuptypecapacity
FROM inbox_files
JOIN file_headers USING (file_id)
JOIN file_records USING (file_id)
WHERE record_no > 1

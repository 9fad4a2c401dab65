-- The text columns that each feed has to bring.
SELECT 'rooms' AS feed, ['propertycode', 'functionroomid', 'abbreviation', 'description',
    'functionroomname', 'areainsquarefeet', 'lengthinfeet', 'widthinfeet', 'areainsquaremeters',
    'lengthinmeters', 'widthinmeters', 'minimumoccupancy', 'maxmumoccupancy', 'optimaloccupancy',
    'status', 'statuscode', 'combinationfunctionroom', 'shareable', 'startdatetime', 'enddatetime']
    AS required
UNION ALL
SELECT 'components',
    ['propertycode', 'functionroomid', 'basefunctionroomid', 'basefunctionroomname']
UNION ALL
SELECT 'setups', ['propertycode', 'functionroomid', 'functionroomsetuptypename',
    'functionroomdescription', 'setuptypecapacity']

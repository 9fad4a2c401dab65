-- The raw identifiers with reserved characters masked.
SELECT record_id,
    regexp_replace(COLUMNS(['functionroomid', 'abbreviation']), '\\(\\*)|[{}\[\]|;<>?/^]', '%\1',
        'g')
FROM room_headers

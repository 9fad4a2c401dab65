-- The header names of every inbox file that has any, in ASCII lower case.
SELECT file_id, list_transform(fields, lambda name:
    translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS header
FROM file_records
WHERE record_no = 1

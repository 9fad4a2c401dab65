-- The fields of every non-empty record of every inbox file. Record 1 is the header.
WITH cut AS (
    SELECT file_id, regexp_extract_all(
        file_text || if(ends_with(file_text, chr(10)), '', chr(13) || chr(10)),
        '(?:"(?:[^"]|"")*"|[^|\n]*?)(?:\||\r?\n)') AS pieces
    FROM inbox_files
), numbered AS (
    SELECT file_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM cut
), in_lines AS (
    SELECT file_id, place, regexp_replace(piece, '(\||\r?\n)$', '') AS field,
        count(*) FILTER (ends_with(piece, chr(10))) OVER (PARTITION BY file_id ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM numbered
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no,
    list(nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        ORDER BY place) AS fields
FROM in_lines
GROUP BY file_id, line_no
HAVING count(*) > 1 OR max(field) != ''

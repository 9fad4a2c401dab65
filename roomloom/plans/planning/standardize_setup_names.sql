-- The commonest setup name within two edits of every name.
-- DuckDB counts edits in bytes, so each pair is first spelled with one byte for each character.
WITH spellings AS (
    SELECT setup_name, count(*) AS row_count, string_split(
        translate(setup_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
            AS letters
    FROM type_setups
    WHERE setup_name IS NOT NULL
    GROUP BY setup_name
), pairs AS (
    SELECT a.*, b AS other, list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM spellings a, spellings b
), measured AS (
    SELECT *, levenshtein(
        array_to_string(list_transform(letters, lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(other.letters, lambda c: chr(list_position(alphabet, c))),
            '')
    )::INTEGER AS distance
    FROM pairs
)
SELECT setup_name, row_count, other.setup_name AS standard_name, distance
FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY setup_name ORDER BY other.row_count DESC, standard_name) = 1

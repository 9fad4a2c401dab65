-- Every cleansed number or flag text, with what it gives as a float, an integer and a boolean.
WITH texts AS (
    SELECT DISTINCT unnest([areainsquarefeet, lengthinfeet, widthinfeet, areainsquaremeters,
        lengthinmeters, widthinmeters, minimumoccupancy, maxmumoccupancy, optimaloccupancy,
        combinationfunctionroom, shareable, setuptypecapacity]) AS text
    FROM cleansed_feeds
), stripped AS (
    SELECT text, trim(text, ' ' || chr(9) || chr(11) || chr(12)) AS bare FROM texts
)
SELECT text,
    CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN coalesce(try_cast(bare AS FLOAT), if(bare LIKE '-%', '-inf', 'inf')::FLOAT)
    END AS as_float,
    CASE WHEN regexp_full_match(bare, '[+-]?[.][0-9]*') THEN 0
        ELSE try_cast(regexp_extract(bare, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)
    END AS as_int,
    CASE WHEN lower(bare) IN ('t', 'true', 'y', 'yes', '1') THEN true
        WHEN lower(bare) IN ('f', 'false', 'n', 'no', '0') THEN false
    END AS as_boolean
FROM stripped

-- The token count and hashed vector of every row of a table `texts (id, body)`.
WITH words AS (
    SELECT id,
        unnest(regexp_extract_all(lower(replace(body, 'İ', 'i' || chr(775))), '[\p{L}\p{Nd}]+'))
        AS word
    FROM texts
), votes AS (
    SELECT id, ('0x' || left(md5(word), 8))::BIGINT % 64 AS place,
        if(contains('02468ace', md5(word)[9]), 1, -1) AS vote
    FROM words
    UNION ALL
    SELECT id, unnest(range(64)), 0 FROM texts
), sums AS (
    SELECT id, place, sum(vote) AS total, sum(abs(vote)) AS tokens,
        sqrt(sum(total * total) OVER (PARTITION BY id)) AS norm
    FROM votes
    GROUP BY id, place
)
SELECT id, sum(tokens)::BIGINT AS token_count,
    list(if(norm = 0, 0, total / norm)::FLOAT ORDER BY place) AS embedding
FROM sums
GROUP BY id

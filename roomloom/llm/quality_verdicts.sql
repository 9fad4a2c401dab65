-- The main counts of each document, and the quality rules that it breaks.
WITH split_texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS filled_lines
    FROM documents
),
word_places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split_texts
),
word_triples AS (
    SELECT
        doc_id, place, word, lead(word) OVER onward AS word_2, lead(word, 2) OVER onward AS word_3
    FROM word_places
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY word_3 IS NOT NULL
),
repeated_triples AS (
    SELECT doc_id, place FROM word_triples
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, word_2, word_3) > 1
),
repeat_counts AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM repeated_triples, range(3) AS steps(step)
    GROUP BY doc_id
),
-- The commonest function words of English, French, German and Spanish.
stop_words AS (
    SELECT flatten(list([word, upper(word[1]) || word[2:], upper(word)])) AS spellings
    FROM unnest(string_split(
        'the be to of and a in that have it for on with as is was are this by from '
        || 'le la les de des du un une et en que est dans pour pas par sur au avec '
        || 'der die das und den von zu mit sich des auf für ist im dem nicht ein eine als '
        || 'el la los las de del que y en un una por con no su para es se', ' ')) AS listed(word)
),
text_counts AS (
    SELECT
        *,
        len(words) AS n_words,
        nullif(n_words, 0) AS per_word,
        nullif(len(filled_lines), 0) AS per_line,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(filled_lines) - len(list_distinct(filled_lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '!')) AS n_exclamations,
        len(list_filter(words, lambda w: NOT regexp_matches(w, '\pL'))) AS n_letterless_words,
        len(list_filter(words, lambda w: list_contains(spellings, w))) AS n_stop_words,
        len(list_filter(filled_lines, lambda l: regexp_matches(l, '^\s*[-*•‣◦]\s'))) AS n_bullets,
        len(regexp_extract_all(body, '(?m)(\.\.\.|…)[ \t\r]*$')) AS n_ellipses
    FROM split_texts LEFT JOIN repeat_counts USING (doc_id), stop_words
),
broken AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN n_repeat_words / per_word > 0.5 THEN 'repetitive' END,
        CASE WHEN word_chars / per_word NOT BETWEEN 2 AND 12 THEN 'word_length' END,
        CASE WHEN n_symbols / per_word > 0.1 THEN 'symbols' END,
        CASE WHEN n_exclamations / per_word > 0.5 THEN 'exclamations' END,
        CASE WHEN n_letterless_words / per_word > 0.3 THEN 'few_letters' END,
        CASE WHEN n_stop_words / per_word < 0.02 THEN 'few_stop_words' END,
        CASE WHEN n_dup_lines / per_line > 0.7 THEN 'repeated_lines' END,
        CASE WHEN n_bullets / per_line > 0.9 THEN 'bullet_lines' END,
        CASE WHEN n_ellipses / per_line > 0.3 THEN 'ellipsis_lines' END
    ) AS broken_rules
    FROM text_counts
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    broken_rules = '' AS kept,
    broken_rules
FROM broken

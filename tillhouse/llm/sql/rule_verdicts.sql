WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
repeated_windows AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
              unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, len(words) - 1)])
                  AS phrase
          FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS covered_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated_windows)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 10 * n_symbols <= n_words
        AND word_chars BETWEEN 2 * n_words AND 12 * n_words
        AND 2 * n_dup_lines <= len(lines)
        AND 10 * len([word FOR word IN words IF regexp_matches(word, '\pL')]) >= 7 * n_words
        AND 2 * len(regexp_extract_all(whole, '\p{Lu}')) <= word_chars
        AND 10 * len([line FOR line IN lines IF regexp_matches(line, '^[ \t]*[-*•‣◦] ')])
            <= 9 * len(lines)
        AND 10 * len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')])
            <= 3 * len(lines) AS kept
FROM split LEFT JOIN repeated USING (doc_id)

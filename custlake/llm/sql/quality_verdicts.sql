-- needs: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS window_text
    FROM document_words
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, window_text) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), measures AS (
    SELECT doc_id, words, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words
    FROM document_words LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND 100 * n_dup_lines <= 50 * len(lines)
           AND 100 * n_symbols <= 10 * n_words
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 100 * len([word FOR word IN words IF regexp_matches(word, '\pL')]) >= 80 * n_words
           AND 100 * len([word FOR word IN words IF regexp_full_match(word, '\P{Ll}*\p{Lu}\P{Ll}*')]) <= 60 * n_words
           AS kept
FROM measures

-- needs: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS place,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS window_text
    FROM document_words
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY window_text)
), covered AS (
    SELECT doc_id, list(DISTINCT place + step) AS places FROM repeated, range(13) AS steps(step) GROUP BY doc_id
), remaining AS (
    SELECT doc_id, len(words) AS n_words,
           [word FOR word, place IN words IF places IS NULL OR NOT list_contains(places, place)] AS kept
    FROM document_words LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, n_words - len(kept) AS n_removed,
       sha256(coalesce(array_to_string(kept, ' '), '')) AS kept_sha256
FROM remaining

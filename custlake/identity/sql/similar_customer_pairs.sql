-- DuckDB counts edits in bytes, so the characters of each pair of names are first mapped to one byte each.
WITH named AS (
    SELECT DISTINCT customer_id, zip_code,
           string_split(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '') AS letters
    FROM raw_customers
    WHERE zip_code > 0 AND trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
), pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.letters AS letters_a, b.letters AS letters_b,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM named a JOIN named b ON a.zip_code = b.zip_code AND a.customer_id < b.customer_id
)
SELECT customer_a, customer_b,
       min(levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN letters_a], ''),
                       array_to_string([chr(list_position(alphabet, c)) FOR c IN letters_b], '')))::INTEGER AS edits
FROM pairs
GROUP BY customer_a, customer_b
HAVING edits <= 2

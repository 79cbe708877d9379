-- DuckDB's levenshtein counts bytes, so each code point outside ASCII first gets a control character of its own.
WITH names AS (
    SELECT full_name AS name, list_distinct(list(account_number)) AS accounts
    FROM (${clean_owners}) WHERE full_name <> '' GROUP BY 1
),
wide AS (
    SELECT letter, chr((row_number() OVER () + 13)::INTEGER) AS stand_in
    FROM (SELECT DISTINCT unnest(regexp_extract_all(name, '[^[:ascii:]]')) AS letter FROM names)
),
narrow AS (
    SELECT *, translate(name,
        (SELECT coalesce(string_agg(letter, '' ORDER BY letter), '') FROM wide),
        (SELECT coalesce(string_agg(stand_in, '' ORDER BY letter), '') FROM wide)) AS bytes
    FROM names
)
SELECT a.name AS name_a, b.name AS name_b, len(a.accounts) AS accounts_a, len(b.accounts) AS accounts_b,
    len(list_intersect(a.accounts, b.accounts)) AS shared_accounts
FROM narrow a JOIN narrow b ON a.name < b.name
WHERE abs(length(a.bytes) - length(b.bytes)) <= 1 AND levenshtein(a.bytes, b.bytes) = 1

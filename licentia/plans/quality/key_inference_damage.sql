WITH owners AS (
    SELECT account_number,
        if(regexp_full_match(account_number, '[+-]?[0-9]+'),
            regexp_replace(regexp_replace(account_number, '^\+?(-?)0*([0-9])', '\1\2'), '^-0\z', '0'),
            account_number) AS numeric_key
    FROM (${clean_owners})
),
accounts AS (
    SELECT account_number, count(*) AS license_rows,
        (SELECT count(*) FROM owners o WHERE o.account_number = l.account_number) AS text_owners,
        (SELECT count(*) FROM owners o WHERE o.numeric_key = l.account_number) AS numeric_owners
    FROM (${clean_licenses}) l GROUP BY account_number
)
SELECT *, if(numeric_owners < text_owners, 'loses', 'gains') AS effect FROM accounts WHERE text_owners <> numeric_owners

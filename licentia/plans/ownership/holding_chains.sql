WITH RECURSIVE owners AS (SELECT * FROM (${clean_owners}) WHERE account_number <> ''),
held AS (
    SELECT DISTINCT a.account_number AS company, b.account_number AS holder
    FROM owners a JOIN owners b ON upper(a.legal_entity_owner) = upper(b.legal_name)
    WHERE b.legal_name <> '' AND a.account_number <> b.account_number
),
chains(account_number, holder_account, depth) USING KEY (account_number, holder_account) AS (
    SELECT company, holder, 1 FROM held
    UNION ALL
    SELECT DISTINCT c.account_number, holder, c.depth + 1
    FROM chains c JOIN held ON company = c.holder_account
    ANTI JOIN recurring.chains known ON known.account_number = c.account_number AND known.holder_account = holder
    WHERE holder <> c.account_number
)
SELECT *, holder_account NOT IN (SELECT company FROM held) AS is_ultimate,
    (SELECT count(DISTINCT nullif(full_name, '')) FROM owners o WHERE o.account_number = holder_account)
        AS holder_persons
FROM chains

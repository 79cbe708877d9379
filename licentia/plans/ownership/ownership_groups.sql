WITH RECURSIVE owners AS (SELECT * FROM (${clean_owners}) WHERE account_number <> ''),
ties AS (
    SELECT account_number, 'person ' || full_name AS owner FROM owners WHERE full_name <> ''
    UNION
    SELECT account_number, 'company ' || upper(legal_entity_owner) FROM owners WHERE legal_entity_owner <> ''
),
links AS (SELECT DISTINCT a.account_number AS one, b.account_number AS other FROM ties a JOIN ties b USING (owner)),
reached AS (
    SELECT account_number, account_number AS origin FROM owners
    UNION
    SELECT other, origin FROM reached JOIN links ON one = account_number WHERE origin < other
),
members AS (SELECT account_number, min(origin) AS group_id FROM reached GROUP BY 1),
sizes AS (
    SELECT group_id, count(DISTINCT account_number) AS group_accounts, count(DISTINCT license_id) AS group_licenses
    FROM members LEFT JOIN (${clean_licenses}) USING (account_number) GROUP BY 1
)
SELECT account_number, group_id, group_accounts, group_licenses FROM members JOIN sizes USING (group_id)

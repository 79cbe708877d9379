WITH steps AS (
    SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS previous_date FROM owner_snapshots GROUP BY 1
),
stakes AS (SELECT *, if(full_name = '', upper(legal_entity_owner), full_name) AS owner FROM (${clean_owner_snapshots})),
teams AS (
    SELECT export_date AS day, account_number, list(DISTINCT owner) AS team
    FROM stakes WHERE account_number <> '' AND owner <> '' GROUP BY 1, 2
),
compared AS (
    SELECT export_date, a.account_number, b.team AS earlier, a.team AS later, unnest(b.team || a.team) AS owner
    FROM steps
    JOIN teams b ON b.day = previous_date
    JOIN teams a ON a.day = export_date AND a.account_number = b.account_number
)
SELECT export_date, account_number, owner, if(list_contains(later, owner), 'joined', 'left') AS change,
    len(earlier) AS owners_before, len(later) AS owners_after
FROM compared
WHERE list_contains(earlier, owner) <> list_contains(later, owner)

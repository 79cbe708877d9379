WITH entries AS (
    SELECT account_number, ward, upper(trim(unnest(string_split(business_activity, '|')), ' ')) AS activity
    FROM (${clean_licenses})
),
counts AS (
    SELECT ward, activity, count(DISTINCT account_number) AS accounts
    FROM entries WHERE account_number <> '' AND ward IS NOT NULL AND activity <> '' GROUP BY ALL
)
SELECT *, accounts / sum(accounts) OVER (PARTITION BY ward) AS ward_share,
    sum(accounts) OVER (PARTITION BY activity) / sum(accounts) OVER () AS overall_share,
    ward_share / overall_share AS concentration
FROM counts

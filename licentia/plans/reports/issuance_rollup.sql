SELECT (3 - bit_count(grouping(issue_year, license_description, ward)))::INTEGER AS level,
    issue_year, license_description, ward, count(*) AS license_rows, count(DISTINCT license_id) AS licenses,
    count(DISTINCT account_number) AS accounts, count(DISTINCT license_id) FILTER (owned) AS owned_licenses
FROM (
    SELECT *, year(date_issued)::INTEGER AS issue_year,
        account_number IN (SELECT account_number FROM (${clean_owners})) AS owned
    FROM (${clean_licenses})
)
GROUP BY ROLLUP (issue_year, license_description, ward)
HAVING count(*) > 0

WITH accounts AS (
    SELECT account_number, coalesce(l.n, 0) AS license_rows, coalesce(o.n, 0) AS owner_rows,
        CASE WHEN o.n IS NULL THEN 'no_owner' WHEN l.n IS NULL THEN 'no_license' ELSE 'matched' END AS status,
        license_rows * greatest(owner_rows, 1) AS merged_rows
    FROM (SELECT account_number, count(*) AS n FROM (${clean_licenses}) GROUP BY 1) l
    FULL JOIN (SELECT account_number, count(*) AS n FROM (${clean_owners}) GROUP BY 1) o USING (account_number)
    WHERE account_number IS NOT NULL
)
SELECT *, merged_rows / nullif(sum(merged_rows) OVER (), 0) AS merged_share FROM accounts

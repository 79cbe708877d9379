WITH merged AS (SELECT * FROM (${merge_license_owners}) WHERE account_number <> '' AND full_name <> ''),
revoked AS (
    SELECT DISTINCT full_name, account_number AS old_account, license_status_change_date AS day
    FROM merged WHERE upper(license_status) = 'REVOKED'
),
opened AS (SELECT full_name, account_number AS new_account, min(date_issued) AS opened_on FROM merged GROUP BY 1, 2)
SELECT full_name, old_account, new_account, max(day) AS revoked_on, opened_on,
    (opened_on - max(day))::INTEGER AS days_between
FROM revoked JOIN opened USING (full_name)
WHERE old_account <> new_account AND opened_on - day BETWEEN 1 AND 365
GROUP BY full_name, old_account, new_account, opened_on

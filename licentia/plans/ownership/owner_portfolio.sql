SELECT full_name, count(DISTINCT account_number) AS accounts, count(DISTINCT license_id) AS licenses,
    count(DISTINCT ward) AS wards,
    count(DISTINCT license_id) FILTER (upper(license_status) = 'ISSUED'
        AND DATE '2026-06-30' BETWEEN license_term_start_date AND license_term_expiration_date) AS active_licenses,
    min(date_issued) AS first_issued, max(date_issued) AS last_issued
FROM (${merge_license_owners})
WHERE full_name <> ''
GROUP BY 1

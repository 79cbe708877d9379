WITH licenses AS (
    SELECT license_id, account_number, max(date_issued) AS date_issued FROM (${clean_licenses}) GROUP BY 1, 2
)
SELECT license_id, account_number, date_issued, count(full_name) AS owner_rows,
    list_sort(list_distinct(list(nullif(full_name, '')))) AS persons,
    list_sort(list_distinct(list(nullif(legal_entity_owner, '')))) AS entities
FROM licenses LEFT JOIN (${clean_owners}) USING (account_number)
GROUP BY 1, 2, 3

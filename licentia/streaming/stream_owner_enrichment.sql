SELECT update_id, license_id, account_number, coalesce(u.legal_name, o.legal_name) AS legal_name, license_status,
    legal_entity_owner, title, full_name
FROM (${stream_clean_licenses}) u LEFT JOIN (${clean_owners}) o USING (account_number)
WHERE NOT is_deleted

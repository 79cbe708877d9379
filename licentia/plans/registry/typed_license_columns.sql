-- A select list: the 26 license columns, trimmed and typed.
CASE WHEN regexp_full_match(license_id, '\s*[+-]?[0-9]+\s*')
    THEN try_cast(license_id AS INTEGER) END AS license_id,
trim(account_number, ' ') AS account_number,
CASE WHEN regexp_full_match(site_number, '\s*[+-]?[0-9]+\s*')
    THEN try_cast(site_number AS INTEGER) END AS site_number,
trim(legal_name, ' ') AS legal_name,
trim(doing_business_as_name, ' ') AS doing_business_as_name,
trim(address, ' ') AS address,
CASE WHEN regexp_full_match(ward, '\s*[+-]?[0-9]+\s*')
    THEN try_cast(ward AS INTEGER) END AS ward,
CASE WHEN regexp_full_match(precinct, '\s*[+-]?[0-9]+\s*')
    THEN try_cast(precinct AS INTEGER) END AS precinct,
CASE WHEN regexp_full_match(police_district, '\s*[+-]?[0-9]+\s*')
    THEN try_cast(police_district AS INTEGER) END AS police_district,
CASE WHEN regexp_full_match(community_area, '\s*[+-]?[0-9]+\s*')
    THEN try_cast(community_area AS INTEGER) END AS community_area,
trim(license_description, ' ') AS license_description,
trim(business_activity, ' ') AS business_activity,
trim(license_number, ' ') AS license_number,
trim(application_type, ' ') AS application_type,
CASE WHEN regexp_full_match(application_created_date, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *')
    THEN try_strptime(application_created_date, '%m/%d/%Y')::DATE END AS application_created_date,
CASE WHEN regexp_full_match(application_requirements_complete, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *')
    THEN try_strptime(application_requirements_complete, '%m/%d/%Y')::DATE END AS application_requirements_complete,
CASE WHEN regexp_full_match(payment_date, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *')
    THEN try_strptime(payment_date, '%m/%d/%Y')::DATE END AS payment_date,
CASE WHEN regexp_full_match(license_term_start_date, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *')
    THEN try_strptime(license_term_start_date, '%m/%d/%Y')::DATE END AS license_term_start_date,
CASE WHEN regexp_full_match(license_term_expiration_date, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *')
    THEN try_strptime(license_term_expiration_date, '%m/%d/%Y')::DATE END AS license_term_expiration_date,
CASE WHEN regexp_full_match(license_approved_for_issuance, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *')
    THEN try_strptime(license_approved_for_issuance, '%m/%d/%Y')::DATE END AS license_approved_for_issuance,
CASE WHEN regexp_full_match(date_issued, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *')
    THEN try_strptime(date_issued, '%m/%d/%Y')::DATE END AS date_issued,
trim(license_status, ' ') AS license_status,
CASE WHEN regexp_full_match(license_status_change_date, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *')
    THEN try_strptime(license_status_change_date, '%m/%d/%Y')::DATE END AS license_status_change_date,
CASE WHEN regexp_full_match(ssa, '\s*[+-]?[0-9]+\s*')
    THEN try_cast(ssa AS INTEGER) END AS ssa,
CASE WHEN NOT contains(latitude, '_')
    THEN try_cast(regexp_replace(latitude, '([0-9.])[dDfF]\s*\z', '\1') AS DOUBLE) + 0 END AS latitude,
CASE WHEN NOT contains(longitude, '_')
    THEN try_cast(regexp_replace(longitude, '([0-9.])[dDfF]\s*\z', '\1') AS DOUBLE) + 0 END AS longitude

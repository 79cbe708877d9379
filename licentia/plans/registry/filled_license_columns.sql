-- A select list: each license column of l filled from r, and the number of nulls that were filled.
coalesce(l.account_number, r.account_number) AS account_number,
coalesce(l.site_number, r.site_number) AS site_number,
coalesce(l.legal_name, r.legal_name) AS legal_name,
coalesce(l.doing_business_as_name, r.doing_business_as_name) AS doing_business_as_name,
coalesce(l.address, r.address) AS address,
coalesce(l.ward, r.ward) AS ward,
coalesce(l.precinct, r.precinct) AS precinct,
coalesce(l.police_district, r.police_district) AS police_district,
coalesce(l.community_area, r.community_area) AS community_area,
coalesce(l.license_description, r.license_description) AS license_description,
coalesce(l.business_activity, r.business_activity) AS business_activity,
coalesce(l.license_number, r.license_number) AS license_number,
coalesce(l.application_type, r.application_type) AS application_type,
coalesce(l.application_created_date, r.application_created_date) AS application_created_date,
coalesce(l.application_requirements_complete, r.application_requirements_complete) AS application_requirements_complete,
coalesce(l.payment_date, r.payment_date) AS payment_date,
coalesce(l.license_term_start_date, r.license_term_start_date) AS license_term_start_date,
coalesce(l.license_term_expiration_date, r.license_term_expiration_date) AS license_term_expiration_date,
coalesce(l.license_approved_for_issuance, r.license_approved_for_issuance) AS license_approved_for_issuance,
coalesce(l.date_issued, r.date_issued) AS date_issued,
coalesce(l.license_status, r.license_status) AS license_status,
coalesce(l.license_status_change_date, r.license_status_change_date) AS license_status_change_date,
coalesce(l.ssa, r.ssa) AS ssa,
coalesce(l.latitude, r.latitude) AS latitude,
coalesce(l.longitude, r.longitude) AS longitude,
(l.account_number IS NULL AND r.account_number IS NOT NULL)::INTEGER
    + (l.site_number IS NULL AND r.site_number IS NOT NULL)::INTEGER
    + (l.legal_name IS NULL AND r.legal_name IS NOT NULL)::INTEGER
    + (l.doing_business_as_name IS NULL AND r.doing_business_as_name IS NOT NULL)::INTEGER
    + (l.address IS NULL AND r.address IS NOT NULL)::INTEGER
    + (l.ward IS NULL AND r.ward IS NOT NULL)::INTEGER
    + (l.precinct IS NULL AND r.precinct IS NOT NULL)::INTEGER
    + (l.police_district IS NULL AND r.police_district IS NOT NULL)::INTEGER
    + (l.community_area IS NULL AND r.community_area IS NOT NULL)::INTEGER
    + (l.license_description IS NULL AND r.license_description IS NOT NULL)::INTEGER
    + (l.business_activity IS NULL AND r.business_activity IS NOT NULL)::INTEGER
    + (l.license_number IS NULL AND r.license_number IS NOT NULL)::INTEGER
    + (l.application_type IS NULL AND r.application_type IS NOT NULL)::INTEGER
    + (l.application_created_date IS NULL AND r.application_created_date IS NOT NULL)::INTEGER
    + (l.application_requirements_complete IS NULL AND r.application_requirements_complete IS NOT NULL)::INTEGER
    + (l.payment_date IS NULL AND r.payment_date IS NOT NULL)::INTEGER
    + (l.license_term_start_date IS NULL AND r.license_term_start_date IS NOT NULL)::INTEGER
    + (l.license_term_expiration_date IS NULL AND r.license_term_expiration_date IS NOT NULL)::INTEGER
    + (l.license_approved_for_issuance IS NULL AND r.license_approved_for_issuance IS NOT NULL)::INTEGER
    + (l.date_issued IS NULL AND r.date_issued IS NOT NULL)::INTEGER
    + (l.license_status IS NULL AND r.license_status IS NOT NULL)::INTEGER
    + (l.license_status_change_date IS NULL AND r.license_status_change_date IS NOT NULL)::INTEGER
    + (l.ssa IS NULL AND r.ssa IS NOT NULL)::INTEGER
    + (l.latitude IS NULL AND r.latitude IS NOT NULL)::INTEGER
    + (l.longitude IS NULL AND r.longitude IS NOT NULL)::INTEGER AS filled_columns

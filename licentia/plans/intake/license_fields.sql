-- A select list: the 26 license columns from a map called record.
record['license_id'] AS license_id,
record['account_number'] AS account_number,
record['site_number'] AS site_number,
record['legal_name'] AS legal_name,
record['doing_business_as_name'] AS doing_business_as_name,
record['address'] AS address,
record['ward'] AS ward,
record['precinct'] AS precinct,
record['police_district'] AS police_district,
record['community_area'] AS community_area,
record['license_description'] AS license_description,
record['business_activity'] AS business_activity,
record['license_number'] AS license_number,
record['application_type'] AS application_type,
record['application_created_date'] AS application_created_date,
record['application_requirements_complete'] AS application_requirements_complete,
record['payment_date'] AS payment_date,
record['license_term_start_date'] AS license_term_start_date,
record['license_term_expiration_date'] AS license_term_expiration_date,
record['license_approved_for_issuance'] AS license_approved_for_issuance,
record['date_issued'] AS date_issued,
record['license_status'] AS license_status,
record['license_status_change_date'] AS license_status_change_date,
record['ssa'] AS ssa,
record['latitude'] AS latitude,
record['longitude'] AS longitude

-- A select list: the 26 license columns in export order.
license_id, account_number, site_number, legal_name, doing_business_as_name, address, ward, precinct,
police_district, community_area, license_description, business_activity, license_number, application_type,
application_created_date, application_requirements_complete, payment_date, license_term_start_date,
license_term_expiration_date, license_approved_for_issuance, date_issued, license_status,
license_status_change_date, ssa, latitude, longitude

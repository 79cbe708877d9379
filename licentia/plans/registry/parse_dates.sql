SELECT license_number, application_created_date, application_requirements_complete, payment_date,
    license_term_start_date, license_term_expiration_date, license_approved_for_issuance, date_issued,
    license_status_change_date
FROM (SELECT ${typed_license_columns} FROM license_export)

SELECT license_number, license_id, site_number, ward, precinct, police_district, community_area, ssa
FROM (SELECT ${typed_license_columns} FROM license_export)

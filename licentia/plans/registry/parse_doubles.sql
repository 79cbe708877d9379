SELECT license_number, latitude, longitude FROM (SELECT ${typed_license_columns} FROM license_export)

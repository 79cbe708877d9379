SELECT * FROM license_export

SELECT trim(COLUMNS(*), ' ') FROM license_export

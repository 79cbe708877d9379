SELECT file_id, export_date, ${license_fields} FROM (${downloaded_licenses}) WHERE NOT malformed

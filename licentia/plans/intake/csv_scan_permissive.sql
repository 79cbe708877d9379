SELECT file_id, export_date, ${owner_fields} FROM (${downloaded_owners})

SELECT DISTINCT update_id, updated_at, is_deleted, ${typed_license_columns} FROM license_updates

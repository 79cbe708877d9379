WITH split AS (${strict_csv_records})
SELECT * FROM (${records_by_header}) WHERE dataset = 'licenses'

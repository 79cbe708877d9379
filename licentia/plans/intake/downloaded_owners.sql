WITH split AS (${lenient_csv_records})
SELECT * FROM (${records_by_header}) WHERE dataset = 'owners'

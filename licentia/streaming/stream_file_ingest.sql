WITH license_snapshots AS (${csv_scan_strict})
${clean_license_snapshots}

WITH sites AS (
    SELECT DISTINCT account_number, license_description, latitude, longitude
    FROM (${clean_licenses})
    WHERE account_number <> '' AND license_description <> ''
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
),
pairs AS (
    SELECT a.*, 2 * 6371000 * asin(sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))
        AS metres
    FROM sites a
    LEFT JOIN sites b ON a.license_description = b.license_description AND a.account_number <> b.account_number
)
SELECT * EXCLUDE (metres), min(metres) FILTER (metres <= 500) AS distance_m FROM pairs GROUP BY ALL

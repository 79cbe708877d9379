WITH terms AS (
    SELECT account_number, license_number, license_id,
        license_term_start_date AS first_day, license_term_expiration_date AS last_day
    FROM (${clean_licenses}) WHERE license_number <> '' AND first_day <= last_day
),
openings AS (
    SELECT DISTINCT account_number, license_number, first_day AS spell_start
    FROM terms t
    WHERE NOT EXISTS (
        SELECT 1 FROM terms o
        WHERE o.account_number = t.account_number AND o.license_number = t.license_number
            AND t.first_day - 1 BETWEEN o.first_day AND o.last_day)
),
spells AS (
    SELECT t.account_number, t.license_number, spell_start, max(last_day) AS spell_end,
        count(DISTINCT license_id) AS terms
    FROM terms t ASOF JOIN openings o
        ON o.account_number = t.account_number AND o.license_number = t.license_number AND first_day >= spell_start
    GROUP BY 1, 2, 3
)
SELECT *, (spell_start - lag(spell_end) OVER w - 1)::INTEGER AS lapse_days
FROM spells
WINDOW w AS (PARTITION BY account_number, license_number ORDER BY spell_start)

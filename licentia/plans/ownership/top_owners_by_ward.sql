WITH merged AS (${merge_license_owners}),
totals AS (SELECT ward, count(DISTINCT license_id) AS total FROM merged GROUP BY 1),
held AS (SELECT ward, full_name, count(DISTINCT license_id) AS licenses FROM merged WHERE full_name <> '' GROUP BY 1, 2)
SELECT ward, row_number() OVER (PARTITION BY ward ORDER BY licenses DESC, full_name)::INTEGER AS position,
    full_name, licenses, licenses / total AS share
FROM held JOIN totals USING (ward)
QUALIFY position <= 10

replace(lower(regexp_replace(coalesce(raw_header, ''), '^[\s\pZ]+|[\s\pZ]+\z', '', 'g')), ' ', '_')

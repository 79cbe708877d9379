SELECT DISTINCT * FROM (${trim_strings})

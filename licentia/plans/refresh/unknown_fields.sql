-- A select item: the trimmed values of a map called record whose names aren't in the list known.
list_sort(list_transform(
    list_filter(map_entries(record), lambda entry: entry.value IS NOT NULL AND NOT list_contains(known, entry.key)),
    lambda entry: [entry.key, trim(entry.value, ' ')])) AS others

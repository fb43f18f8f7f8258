-- Each space-separated word with a capital first letter.
array_to_string(
    list_transform(string_split(trim($input, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')

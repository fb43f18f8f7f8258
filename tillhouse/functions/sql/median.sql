-- The ceil(n/2)-th smallest of a group's non-null values.
list_sort(list($input) FILTER ($input IS NOT NULL))[(count($input) + 1) // 2]

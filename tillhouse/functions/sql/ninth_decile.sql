-- The ceil(9n/10)-th smallest of a group's non-null values.
list_sort(list($input) FILTER ($input IS NOT NULL))[(9 * count($input) + 9) // 10]

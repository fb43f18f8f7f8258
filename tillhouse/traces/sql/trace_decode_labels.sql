SELECT * EXCLUDE (code), {{status_label: code}} AS cleaned
FROM (SELECT *, {{whole_number: raw}} AS code FROM {{purchase_values: estado}})

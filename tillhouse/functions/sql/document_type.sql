CASE
    WHEN length($input) = 8 THEN 'DNI'
    WHEN length($input) = 11 AND $input[:2] IN ('10', '20') THEN 'RUC' || $input[:2]
END

CASE
    WHEN $input <= 3 THEN '[0 – 3 días]'
    WHEN $input <= 7 THEN '[4 – 7 días]'
    WHEN $input >= 8 THEN '[más de 8 días]'
END

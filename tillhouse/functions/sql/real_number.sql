-- Text to a double.
CASE WHEN regexp_full_match(
    lower($input),
    '[ \t-\r]*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan)[ \t-\r]*')
    THEN TRY_CAST($input AS DOUBLE)
END

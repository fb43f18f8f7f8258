-- Text to a 32-bit integer, with the fraction cut off.
CASE WHEN regexp_full_match($input, '[ \t-\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t-\r]*')
    THEN TRY_CAST(
        regexp_extract($input, '[+-]') || '0' || regexp_extract($input, '^[^0-9.]*([0-9]*)', 1)
        AS INTEGER)
END

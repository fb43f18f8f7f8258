-- dd/MM/yyyy or dd-MM-yy, between any spaces.
CASE
    WHEN regexp_full_match($input, ' *[0-9]{2}/[0-9]{2}/[0-9]{4} *') AND $input NOT LIKE '%/0000%'
        THEN TRY_CAST(regexp_replace(trim($input), '(..)/(..)/(....)', '\3-\2-\1') AS DATE)
    WHEN regexp_full_match($input, ' *[0-9]{2}-[0-9]{2}-[0-9]{2} *')
        THEN TRY_CAST(regexp_replace(trim($input), '(..)-(..)-(..)', '20\3-\2-\1') AS DATE)
END

-- A subtotal rounded half-up to cents by its shortest decimal form; 0 if it is no amount.
CAST(CASE WHEN abs($input) <= 1e15 THEN CAST($input AS VARCHAR) ELSE '0' END AS DECIMAL(38, 2))

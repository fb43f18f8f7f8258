-- The star joined up again is the flat fact. The other three keys have no fixed values.
SELECT *, coalesce(CAST(strftime(fecha_orden, '%Y%m%d') AS INTEGER), 0) AS date_key
FROM {{gold_fact}}

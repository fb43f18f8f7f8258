SELECT * FROM {{gold_fact}} ORDER BY ALL NULLS LAST LIMIT 10

-- DuckDB's edit distance counts bytes, so characters are first spelt with one letter each.
WITH folded AS (
    SELECT DISTINCT cliente_id, departamento,
        trim(regexp_replace(strip_accents(lower(nombre_cliente)), ' +', ' ', 'g'), ' ') AS name
    FROM {{purchases}}
    WHERE cliente_id IS NOT NULL AND departamento IS NOT NULL
), wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(name, '[^\x00-\x7f]')) AS letter FROM folded)
), names AS (
    SELECT cliente_id, departamento,
        translate(name, (SELECT letters FROM wide), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
    FROM folded WHERE length(name) >= 12
)
SELECT a.cliente_id AS cliente_id_a, b.cliente_id AS cliente_id_b,
    CAST(min(levenshtein(a.name, b.name)) AS INTEGER) AS distance
FROM names a JOIN names b ON a.departamento = b.departamento AND a.cliente_id < b.cliente_id
WHERE CASE WHEN abs(length(a.name) - length(b.name)) <= 1 THEN levenshtein(a.name, b.name) <= 1 END
GROUP BY ALL

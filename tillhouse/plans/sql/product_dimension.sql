WITH l AS (SELECT * FROM {{lines}} WHERE producto <> ''),
majority AS (
    SELECT producto, categoria, subcategoria
    FROM l WHERE categoria IS NOT NULL AND subcategoria IS NOT NULL
    GROUP BY producto, categoria, subcategoria
    QUALIFY row_number() OVER (PARTITION BY producto ORDER BY count(*) DESC, categoria, subcategoria) = 1
)
SELECT producto, m.categoria, m.subcategoria,
    count(*) AS lines,
    count(*) FILTER (l.categoria IS NOT NULL AND l.subcategoria IS NOT NULL
        AND (l.categoria <> m.categoria OR l.subcategoria <> m.subcategoria)) AS conflicting_lines,
    count(DISTINCT nombre_archivo) AS retailers,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM l LEFT JOIN majority m USING (producto)
GROUP BY producto, m.categoria, m.subcategoria

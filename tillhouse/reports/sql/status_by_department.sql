SELECT departamento, tipo_compra,
    count(*) FILTER (estado = 'Creado') AS creado,
    count(*) FILTER (estado = 'En Curso') AS en_curso,
    count(*) FILTER (estado = 'Programado') AS programado,
    count(*) FILTER (estado = 'Cancelado') AS cancelado,
    count(*) FILTER (estado = 'Entregado') AS entregado,
    count(*) FILTER (estado = 'No Definido') AS no_definido,
    count(*) AS total
FROM {{purchases}}
GROUP BY ALL

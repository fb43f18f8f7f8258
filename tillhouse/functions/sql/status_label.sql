CASE $input
    WHEN 1 THEN 'Creado' WHEN 2 THEN 'En Curso' WHEN 3 THEN 'Programado'
    WHEN 4 THEN 'Cancelado' WHEN 5 THEN 'Entregado' ELSE 'No Definido'
END

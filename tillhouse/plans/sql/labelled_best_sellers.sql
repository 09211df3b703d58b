SELECT *,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
     'Octubre', 'Noviembre', 'Diciembre'][month] AS mes,
    'Top ' || ranking AS top
FROM ($monthly_best_sellers)
WHERE year BETWEEN 2022 AND 2025

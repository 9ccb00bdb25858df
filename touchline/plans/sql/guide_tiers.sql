-- The terms that mark each tier of method guides; the last tier takes all others.
SELECT * FROM (VALUES
    (0, 'glosario'),
    (1, 'interpretar el informe'), (1, 'lectura táctica'), (1, 'lectura tactica'),
    (2, 'intensidad'), (2, 'zonas'), (2, 'progresión'), (2, 'progresion'),
    (3, 'calidad de datos'), (3, 'pipeline'), (3, 'rag'),
    (4, '')
) AS tiers (tier, term)

-- The terms that make an offered passage generic.
SELECT unnest(['xg', 'obv', 'presiones', 'recuperaciones', 'structured streaming', 'kafka', 'spark', 'informe',
               'métricas', 'metricas', 'calidad de datos', 'glosario', 'zonas', 'intensidad', 'pipeline']) AS term

-- Monthly product demand standardised within its product type.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
ty AS (SELECT cod, tipo FROM (SELECT cod, tipo, count(*) AS c FROM cur WHERE tipo IS NOT NULL GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY cod ORDER BY c DESC, tipo) = 1),
m AS (SELECT cod, CAST(date_trunc('month', CAST(timezone('UTC', dh_emi) AS DATE)) AS DATE) AS month, coalesce(sum(qcom), 0) AS y FROM cur GROUP BY ALL),
j AS (SELECT ty.tipo, m.* FROM m JOIN ty USING (cod)),
s AS (SELECT tipo, avg(y) AS mu, stddev_pop(y) AS sd FROM j GROUP BY tipo)
SELECT j.tipo, cod, month, y, CASE WHEN sd > 0 THEN (y - mu) / sd ELSE 0.0 END AS z FROM j JOIN s USING (tipo)

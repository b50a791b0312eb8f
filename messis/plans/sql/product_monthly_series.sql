-- Gap-free monthly signed net series per product.
WITH d AS (SELECT codigo, make_date(ano, mes, 1) AS month, coalesce(sum(venda), 0) AS y
           FROM product_sales WHERE codigo IS NOT NULL GROUP BY ALL),
r AS (SELECT codigo, min(month) AS lo, max(month) AS hi FROM d GROUP BY codigo),
g AS (SELECT codigo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM r)
SELECT g.codigo, g.month, coalesce(d.y, 0) AS y, d.y IS NOT NULL AS observed FROM g LEFT JOIN d USING (codigo, month)

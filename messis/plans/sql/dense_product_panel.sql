-- Every product x every month with sales, absolute net demand, 0 in gaps.
WITH d AS (SELECT codigo, make_date(ano, mes, 1) AS month, abs(coalesce(sum(venda), 0)) AS y
           FROM product_sales WHERE codigo IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT codigo FROM product_sales WHERE codigo IS NOT NULL),
m AS (SELECT DISTINCT make_date(ano, mes, 1) AS month FROM product_sales)
SELECT p.codigo, m.month, coalesce(d.y, 0) AS y FROM p CROSS JOIN m LEFT JOIN d USING (codigo, month)

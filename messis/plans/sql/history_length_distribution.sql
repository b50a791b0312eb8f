-- Products per history length in months, with the cumulative share.
WITH l AS (SELECT codigo, count(DISTINCT (ano, mes)) AS months FROM product_sales WHERE codigo IS NOT NULL GROUP BY codigo),
c AS (SELECT months, count(*) AS products FROM l GROUP BY months)
SELECT months, products, 100.0 * sum(products) OVER (ORDER BY months) / sum(products) OVER () AS cumulative_pct,
       100.0 * sum(products) OVER (ORDER BY months) / sum(products) OVER () < 80 AS below_80
FROM c

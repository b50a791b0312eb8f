-- Histogram of product-month demand in bins of 500 from the minimum.
WITH d AS (SELECT abs(coalesce(sum(venda), 0)) AS v FROM product_sales WHERE codigo IS NOT NULL GROUP BY codigo, ano, mes),
m AS (SELECT min(v) AS m FROM d)
SELECT CAST(floor((v - m) / 500) AS BIGINT) AS bin, m + 500 * floor((v - m) / 500) AS lower,
       m + 500 * floor((v - m) / 500) + 500 AS upper, count(*) AS product_months
FROM d, m GROUP BY ALL

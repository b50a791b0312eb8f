-- Box-plot statistics of observed product-month demand per calendar month.
WITH d AS (SELECT mes, abs(coalesce(sum(venda), 0)) AS v FROM product_sales WHERE codigo IS NOT NULL GROUP BY codigo, ano, mes),
q AS (SELECT mes, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM d GROUP BY mes)
SELECT CAST(q.mes AS INTEGER) AS calendar_month, n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM d JOIN q USING (mes) GROUP BY q.mes, n, q1, median, q3

-- Demand by product type and calendar month over years.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
t AS (SELECT tipo, year(CAST(timezone('UTC', dh_emi) AS DATE)) AS y, month(CAST(timezone('UTC', dh_emi) AS DATE)) AS calendar_month,
             coalesce(sum(qcom), 0) AS t FROM cur WHERE tipo IS NOT NULL GROUP BY ALL)
SELECT tipo, CAST(calendar_month AS INTEGER) AS calendar_month, sum(t) AS total, avg(t) AS mean, count(*) AS years FROM t GROUP BY ALL

-- Flat 7-day forecast from the mean of the last 3 observed days.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
d AS (SELECT cod AS unique_id, CAST(timezone('UTC', dh_emi) AS DATE) AS ds, coalesce(sum(qcom), 0) AS y FROM cur GROUP BY ALL),
l AS (SELECT unique_id, avg(y) AS y_pred, max(ds) AS last FROM (
        SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS p FROM d) WHERE p <= 3 GROUP BY unique_id)
SELECT unique_id, CAST(last + INTERVAL (s) DAY AS DATE) AS ds, CAST(s AS INTEGER) AS step, y_pred
FROM l, range(1, 8) t(s)

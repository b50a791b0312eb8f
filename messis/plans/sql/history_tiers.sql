-- Daily series routed by their number of days with lines.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
d AS (SELECT cod AS unique_id, count(DISTINCT CAST(timezone('UTC', dh_emi) AS DATE)) AS rows FROM cur GROUP BY cod)
SELECT unique_id, rows, CASE WHEN rows < 12 THEN 'short' WHEN rows < 30 THEN 'medium' ELSE 'long' END AS tier FROM d

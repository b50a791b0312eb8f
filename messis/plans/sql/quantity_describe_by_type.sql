-- Describe current line quantities per product type.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1)
SELECT tipo, count(qcom) AS n, avg(qcom) AS mean, stddev_samp(qcom) AS std, min(qcom) AS min,
       quantile_cont(qcom, 0.25) AS q25, quantile_cont(qcom, 0.5) AS median, quantile_cont(qcom, 0.75) AS q75, max(qcom) AS max
FROM cur WHERE tipo IS NOT NULL AND qcom IS NOT NULL GROUP BY tipo

-- Daily demand per product with calendar features.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
d AS (SELECT cod AS unique_id, CAST(timezone('UTC', dh_emi) AS DATE) AS ds, coalesce(sum(qcom), 0) AS y FROM cur GROUP BY ALL)
SELECT unique_id, ds, y, CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month, CAST(day(ds) AS INTEGER) AS day,
       CAST(isodow(ds) - 1 AS INTEGER) AS weekday, CAST(dayofyear(ds) AS INTEGER) AS day_of_year,
       CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM d

-- Lag, lagged-mean and calendar features per daily product series.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
d AS (SELECT cod AS unique_id, CAST(timezone('UTC', dh_emi) AS DATE) AS ds, coalesce(sum(qcom), 0) AS y FROM cur GROUP BY ALL)
SELECT unique_id, ds, y,
  lag(y, 1) OVER w AS lag1, lag(y, 7) OVER w AS lag7, lag(y, 14) OVER w AS lag14,
  avg(y) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expanding_mean,
  CASE WHEN count(y) OVER (w ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) = 3 THEN avg(y) OVER (w ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) END AS rolling_mean_3,
  CASE WHEN count(y) OVER (w ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) = 7 THEN avg(y) OVER (w ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) END AS rolling_mean_7,
  CASE WHEN count(y) OVER (w ROWS BETWEEN 27 PRECEDING AND 14 PRECEDING) = 14 THEN avg(y) OVER (w ROWS BETWEEN 27 PRECEDING AND 14 PRECEDING) END AS rolling_mean_14,
  CAST(isodow(ds) - 1 AS INTEGER) AS weekday, CAST(day(ds) AS INTEGER) AS day,
  CASE WHEN isodow(ds) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM d WINDOW w AS (PARTITION BY unique_id ORDER BY ds)

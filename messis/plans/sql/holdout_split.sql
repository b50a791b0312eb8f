-- Last 7 rows of each daily series are the test set.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
d AS (SELECT cod AS unique_id, CAST(timezone('UTC', dh_emi) AS DATE) AS ds, coalesce(sum(qcom), 0) AS y FROM cur GROUP BY ALL),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS INTEGER) AS position,
             count(*) OVER (PARTITION BY unique_id) AS n FROM d)
SELECT unique_id, ds, y, position, CASE WHEN position <= 7 AND n > 7 THEN 'test' ELSE 'train' END AS split FROM p

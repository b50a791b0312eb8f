-- Ten best-selling products with their monthly totals.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
m AS (SELECT cod, date_trunc('month', CAST(timezone('UTC', dh_emi) AS DATE)) AS month, coalesce(sum(qcom), 0) AS qty FROM cur GROUP BY ALL),
t AS (SELECT cod, sum(qty) AS total FROM m GROUP BY cod ORDER BY total DESC, cod LIMIT 10),
r AS (SELECT cod, total, CAST(row_number() OVER (ORDER BY total DESC, cod) AS INTEGER) AS rank FROM t)
SELECT r.rank, m.cod, CAST(m.month AS DATE) AS month, m.qty, r.total FROM m JOIN r USING (cod)

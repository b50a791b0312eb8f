-- Five largest branches with their quantity per product.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
p AS (SELECT codfil, cod, coalesce(sum(qcom), 0) AS qty FROM cur GROUP BY ALL),
t AS (SELECT codfil, sum(qty) AS total FROM p GROUP BY codfil ORDER BY total DESC, codfil LIMIT 5),
r AS (SELECT codfil, total, CAST(row_number() OVER (ORDER BY total DESC, codfil) AS INTEGER) AS rank FROM t)
SELECT r.rank, p.codfil, p.cod, p.qty, r.total FROM p JOIN r USING (codfil)

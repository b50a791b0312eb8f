-- Each product's share of its type's mean demand over the last six panel months.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
c AS (SELECT *, date_trunc('month', CAST(timezone('UTC', dh_emi) AS DATE)) AS month FROM cur),
ty AS (SELECT cod, tipo FROM (SELECT cod, tipo, count(*) AS n FROM c WHERE tipo IS NOT NULL GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY cod ORDER BY n DESC, tipo) = 1),
last6 AS (SELECT DISTINCT month FROM c ORDER BY month DESC LIMIT 6),
s AS (SELECT cod, coalesce(sum(qcom), 0) AS q FROM c WHERE month IN (SELECT month FROM last6) GROUP BY cod),
p AS (SELECT ty.tipo, ty.cod, coalesce(s.q, 0) / (SELECT count(*) FROM last6) AS recent_mean FROM ty LEFT JOIN s USING (cod)),
t AS (SELECT tipo, sum(recent_mean) AS tot FROM p GROUP BY tipo)
SELECT p.tipo, p.cod, recent_mean, CASE WHEN tot <> 0 THEN recent_mean / tot ELSE 0.0 END AS share FROM p JOIN t USING (tipo)

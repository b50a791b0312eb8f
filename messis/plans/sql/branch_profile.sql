-- Branch line-quantity profile and most frequent trade name.
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
names AS (SELECT codfil, xfantemit AS name FROM (SELECT codfil, xfantemit, count(*) AS c FROM cur WHERE xfantemit IS NOT NULL GROUP BY ALL)
          QUALIFY row_number() OVER (PARTITION BY codfil ORDER BY c DESC, xfantemit) = 1)
SELECT c.codfil, count(qcom) AS n, avg(qcom) AS mean_qcom,
       CASE WHEN count(qcom) = 1 THEN 0.0 ELSE stddev_samp(qcom) END AS std_qcom, any_value(names.name) AS name
FROM cur c LEFT JOIN names USING (codfil) GROUP BY c.codfil

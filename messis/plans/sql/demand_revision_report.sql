-- Lines and quantity of each month known 1 to 12 months on, against the final versions.
WITH v AS (SELECT DISTINCT line_id, timezone('UTC', received_at) AS received, timezone('UTC', dh_emi) AS emitted, qcom FROM invoice_lines),
final AS (SELECT date_trunc('month', emitted) AS month, count(*) AS final_lines, coalesce(sum(qcom), 0) AS final_qty
          FROM (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received DESC) = 1) GROUP BY ALL),
grid AS (SELECT month, age, month + to_months(CAST(age AS INTEGER)) AS seen, final_lines, final_qty FROM final, range(1, 13) AS ages(age)
         WHERE month + to_months(CAST(age AS INTEGER)) <= (SELECT max(received) FROM v)),
times AS (SELECT DISTINCT seen FROM grid),
known AS (SELECT seen, date_trunc('month', emitted) AS month, count(*) AS known_lines, sum(qcom) AS known_qty
          FROM (SELECT seen, v.* FROM times JOIN v ON received < seen QUALIFY row_number() OVER (PARTITION BY seen, line_id ORDER BY received DESC) = 1) GROUP BY ALL)
SELECT CAST(month AS DATE) AS month, CAST(age AS INTEGER) AS age, coalesce(known_lines, 0) AS known_lines, coalesce(known_qty, 0) AS known_qty,
       final_lines, final_qty, coalesce(known_lines, 0) / final_lines AS completeness
FROM grid LEFT JOIN known USING (seen, month)

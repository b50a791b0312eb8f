-- Typed indicator values per feed, measure and month; later line wins.
WITH t AS (
  SELECT feed, measure, line_no,
         CAST(date_trunc('month', coalesce(try_strptime(trim(data), '%Y-%m-%d'), try_strptime(trim(data), '%d/%m/%Y'))) AS DATE) AS month,
         CASE WHEN length(trim(valor)) > 0 THEN TRY_CAST(replace(replace(trim(valor), '.', ''), ',', '.') AS DOUBLE) END AS value
  FROM indicator_feed)
SELECT feed, measure, month, value, line_no FROM t WHERE month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, measure, month ORDER BY line_no DESC) = 1

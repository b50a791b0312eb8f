-- Credit amount, area and record count per municipality and month from the accepted fetches.
WITH p AS (SELECT DISTINCT ON (request_key, attempt, page_no) * FROM credit_pages),
att AS (
  SELECT request_key, attempt, count(*) AS pages, min(page_no) AS lo, max(page_no) AS hi,
         count(*) FILTER (WHERE http_status <> 200) AS bad,
         arg_max(CASE WHEN json_valid(body) AND (json_extract_string(body, '$."@odata.nextLink"') IS NOT NULL
                                                 OR json_extract_string(body, '$."odata.nextLink"') IS NOT NULL)
                      THEN 1 ELSE 0 END, page_no) AS last_next
  FROM p GROUP BY ALL),
acc AS (SELECT request_key, max(attempt) AS attempt FROM att
        WHERE bad = 0 AND lo = 1 AND hi = pages AND last_next = 0 GROUP BY request_key),
rec AS (SELECT unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) AS r
        FROM p JOIN acc USING (request_key, attempt) WHERE json_valid(p.body)),
typed AS (SELECT json_extract_string(r, '$.codIbge') AS cod_ibge,
                 CAST(TRY_CAST(json_extract_string(r, '$.AnoEmissao') AS DOUBLE) AS INTEGER) AS y,
                 CAST(TRY_CAST(json_extract_string(r, '$.MesEmissao') AS DOUBLE) AS INTEGER) AS m,
                 TRY_CAST(json_extract_string(r, '$.VlCusteio') AS DOUBLE) AS v,
                 TRY_CAST(json_extract_string(r, '$.AreaCusteio') AS DOUBLE) AS a
          FROM rec)
SELECT cod_ibge, make_date(y, m, 1) AS month, sum(v) AS credit, coalesce(sum(a), 0) AS area, count(*) AS records
FROM typed WHERE y IS NOT NULL AND m BETWEEN 1 AND 12 GROUP BY cod_ibge, y, m

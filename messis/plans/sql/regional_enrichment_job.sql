-- Current invoice lines with resolved place, monthly credit and five regional crop prices.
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
          FROM rec),
credit AS (SELECT cod_ibge, make_date(y, m, 1) AS data, sum(v) AS VlCusteio, sum(a) AS AreCusteio FROM typed
           WHERE y IS NOT NULL AND m BETWEEN 1 AND 12 GROUP BY cod_ibge, y, m),
pm AS (SELECT commodity, uf, CAST(date_trunc('month', coalesce(try_strptime(data, '%d/%m/%Y'), try_strptime(data, '%Y-%m-%d %H:%M:%S'))) AS DATE) AS data,
              avg(preco) AS preco
       FROM crop_prices WHERE preco IS NOT NULL GROUP BY ALL),
prices AS (SELECT uf AS uf_oficial, data,
                  max(preco) FILTER (WHERE commodity = 'feijao') AS preco_feijao,
                  max(preco) FILTER (WHERE commodity = 'laranja') AS preco_laranja,
                  max(preco) FILTER (WHERE commodity = 'trigo') AS preco_trigo,
                  max(preco) FILTER (WHERE commodity = 'soja') AS preco_soja,
                  max(preco) FILTER (WHERE commodity = 'milho') AS preco_milho
           FROM pm WHERE data IS NOT NULL GROUP BY ALL),
cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
res AS (SELECT c.line_id, c.ano, c.mes, c.cod, c.codfil, c.xmun, c.tipo, c.qcom, a.nome_correto, g.cod_ibge, g.nome_oficial, g.uf_oficial,
               CASE WHEN c.ano IS NOT NULL AND c.mes BETWEEN 1 AND 12 THEN make_date(c.ano, c.mes, 1) END AS data
        FROM cur c LEFT JOIN (SELECT DISTINCT xmun, nome_correto FROM place_aliases) a ON c.xmun = a.xmun
        LEFT JOIN gazetteer g ON a.nome_correto = g.nome_correto)
SELECT res.line_id, res.ano, res.mes, res.cod, res.codfil, res.xmun, res.tipo, res.qcom, res.nome_correto, res.cod_ibge,
       res.nome_oficial, res.uf_oficial, res.data, credit.VlCusteio, credit.AreCusteio,
       prices.preco_feijao, prices.preco_laranja, prices.preco_trigo, prices.preco_soja, prices.preco_milho
FROM res LEFT JOIN credit ON res.cod_ibge = credit.cod_ibge AND res.data = credit.data
LEFT JOIN prices ON res.uf_oficial = prices.uf_oficial AND res.data = prices.data

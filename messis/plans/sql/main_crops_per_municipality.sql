-- Fewest crops by mean share of area that cover more than 90 percent, per selling municipality.
WITH sheet AS (
  SELECT last_value(municipio IGNORE NULLS) OVER w AS municipio, last_value(produto IGNORE NULLS) OVER w AS produto,
         codigo, quant_produzida_t, percentual_utilizado
  FROM crop_production WINDOW w AS (PARTITION BY source_file ORDER BY sheet_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
codes AS (SELECT DISTINCT g.cod_ibge FROM (SELECT DISTINCT xmun FROM invoice_lines WHERE xmun IS NOT NULL) i
          JOIN (SELECT DISTINCT xmun, nome_correto FROM place_aliases) a USING (xmun) JOIN gazetteer g USING (nome_correto)),
shares AS (SELECT municipio, produto, avg(percentual_utilizado) AS share FROM sheet
           WHERE quant_produzida_t IS NOT NULL AND codigo IN (SELECT cod_ibge FROM codes) GROUP BY ALL),
r AS (SELECT municipio, produto, CAST(row_number() OVER v AS INTEGER) AS rank, share,
             sum(share) OVER (v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
      FROM shares WINDOW v AS (PARTITION BY municipio ORDER BY share DESC, produto))
SELECT municipio, produto, rank, share, cumulative FROM r WHERE cumulative - share <= 90

-- Share of area grown minus share of value sold per municipality and commodity.
WITH rules(place, pattern, commodity) AS (VALUES (1, 'soja', 'soja'), (2, 'milho', 'milho'), (3, 'feij', 'feijao'), (4, 'trigo', 'trigo'), (5, 'laranj', 'laranja'), (5, 'suco', 'laranja')),
cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1),
sold AS (SELECT g.cod_ibge, (SELECT arg_min(commodity, place) FROM rules WHERE contains(lower(c.xprod), pattern)) AS commodity, coalesce(c.qcom * c.vuncom, 0) AS amount
         FROM cur c JOIN (SELECT DISTINCT xmun, nome_correto FROM place_aliases) a ON c.xmun = a.xmun JOIN gazetteer g ON a.nome_correto = g.nome_correto),
sheet AS (SELECT codigo AS cod_ibge, quant_produzida_t, percentual_utilizado AS amount,
                 last_value(produto IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY sheet_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS produto FROM crop_production),
grown AS (SELECT cod_ibge, (SELECT arg_min(commodity, place) FROM rules WHERE contains(lower(produto), pattern)) AS commodity, amount
          FROM sheet WHERE cod_ibge IS NOT NULL AND quant_produzida_t IS NOT NULL),
places AS (SELECT cod_ibge FROM sold WHERE commodity IS NOT NULL INTERSECT SELECT cod_ibge FROM grown WHERE commodity IS NOT NULL),
cells AS (SELECT cod_ibge, commodity, coalesce((SELECT sum(amount) FROM grown g WHERE g.cod_ibge = p.cod_ibge AND g.commodity = r.commodity), 0) AS area,
                 coalesce((SELECT sum(amount) FROM sold s WHERE s.cod_ibge = p.cod_ibge AND s.commodity = r.commodity), 0) AS sales
          FROM places p, (SELECT DISTINCT commodity FROM rules) r),
shares AS (SELECT cod_ibge, commodity, CASE WHEN sum(area) OVER w > 0 THEN area / sum(area) OVER w END AS area_share,
                  CASE WHEN sum(sales) OVER w > 0 THEN sales / sum(sales) OVER w END AS sales_share FROM cells WINDOW w AS (PARTITION BY cod_ibge))
SELECT *, area_share - sales_share AS gap FROM shares

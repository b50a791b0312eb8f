-- Raw municipality spellings resolved through aliases and gazetteer.
WITH s AS (SELECT xmun, count(*) AS lines FROM invoice_lines WHERE xmun IS NOT NULL GROUP BY xmun),
a AS (SELECT DISTINCT xmun, nome_correto FROM place_aliases)
SELECT s.xmun, s.lines, a.nome_correto, g.cod_ibge, g.nome_oficial, g.uf_oficial,
       CASE WHEN g.nome_correto IS NOT NULL THEN 'matched' WHEN a.nome_correto IS NOT NULL THEN 'stale' ELSE 'unknown' END AS status
FROM s LEFT JOIN a ON s.xmun = a.xmun LEFT JOIN gazetteer g ON a.nome_correto = g.nome_correto

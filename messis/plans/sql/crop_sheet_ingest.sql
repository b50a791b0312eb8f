-- Production sheet rows with merged cells filled down within each file.
SELECT source_file, sheet_row,
       last_value(municipio IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY sheet_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS municipio,
       last_value(produto IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY sheet_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS produto,
       ano, codigo AS cod_ibge, quant_produzida_t, percentual_utilizado
FROM crop_production

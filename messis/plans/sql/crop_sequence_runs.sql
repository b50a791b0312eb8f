-- Crops in sheet order without consecutive repeats.
SELECT source_file, sheet_row, produto FROM (
  SELECT source_file, sheet_row, produto, lag(produto) OVER (PARTITION BY source_file ORDER BY sheet_row) AS prev
  FROM crop_production WHERE produto IS NOT NULL)
WHERE prev IS NULL OR prev <> produto

-- Commodity named by each product's descriptions (first rule in order wins).
SELECT cod,
       CASE min(CASE WHEN lower(xprod) LIKE '%soja%' THEN 1 WHEN lower(xprod) LIKE '%milho%' THEN 2
                     WHEN lower(xprod) LIKE '%feij%' THEN 3 WHEN lower(xprod) LIKE '%trigo%' THEN 4
                     WHEN lower(xprod) LIKE '%laranj%' OR lower(xprod) LIKE '%suco%' THEN 5 END)
         WHEN 1 THEN 'soja' WHEN 2 THEN 'milho' WHEN 3 THEN 'feijao' WHEN 4 THEN 'trigo' WHEN 5 THEN 'laranja' END AS category,
       count(*) AS lines
FROM invoice_lines GROUP BY cod

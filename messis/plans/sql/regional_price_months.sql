-- One mean price per commodity, state and month.
SELECT commodity, uf,
       CAST(date_trunc('month', coalesce(try_strptime(data, '%d/%m/%Y'), try_strptime(data, '%Y-%m-%d %H:%M:%S'))) AS DATE) AS month,
       avg(preco) AS preco, count(*) AS quotes
FROM crop_prices WHERE preco IS NOT NULL GROUP BY ALL

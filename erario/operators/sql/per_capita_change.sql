WITH {{classified}},
yearly AS (
  SELECT entity, account, year, sum(amount) / nullif(max(population), 0) AS per_capita
  FROM classified
  WHERE stage = 'Despesas Pagas' AND account_level = 'funcao' AND entity IS NOT NULL
  GROUP BY ALL
)
SELECT a.entity, a.account, a.year, a.per_capita, b.per_capita AS prev_per_capita,
       (a.per_capita - b.per_capita) / nullif(b.per_capita, 0) * 100 AS change_pct
FROM yearly a JOIN yearly b ON a.entity = b.entity AND a.account = b.account AND b.year = a.year - 1

WITH {{classified}},
paid AS (
  SELECT entity, year, account, sum(amount) AS paid FROM classified
  WHERE stage = 'Despesas Pagas' AND account_level = 'funcao' AND entity IS NOT NULL
  GROUP BY ALL
)
SELECT entity, year, account, paid,
       paid / nullif(sum(paid) OVER (PARTITION BY entity, year), 0) * 100 AS share_pct
FROM paid

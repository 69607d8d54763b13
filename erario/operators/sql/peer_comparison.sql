WITH {{classified}}, {{reference_year}},
pc AS (
  SELECT entity, account, population, round(sum(amount) / nullif(population, 0), 2) AS paid_per_capita
  FROM classified
  WHERE stage = 'Despesas Pagas' AND account_level = 'funcao' AND year = (SELECT year FROM ref)
  GROUP BY entity, account, population
)
SELECT entity, account, population, paid_per_capita,
       avg(paid_per_capita) OVER (PARTITION BY account) AS peer_mean,
       paid_per_capita / nullif(avg(paid_per_capita) OVER (PARTITION BY account), 0) AS ratio
FROM pc

pc AS (
  SELECT entity, account, population, sum(amount) AS paid,
         round(sum(amount) / nullif(population, 0), 2) AS paid_per_capita
  FROM classified
  WHERE stage = 'Despesas Pagas' AND account_level = 'funcao' AND year = (SELECT year FROM ref)
  GROUP BY entity, account, population
)

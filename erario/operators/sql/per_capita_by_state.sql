WITH {{classified}}, {{reference_year}},
rows AS (
  SELECT * FROM classified
  WHERE stage = 'Despesas Pagas' AND account_level = 'funcao' AND year = (SELECT year FROM ref)
    AND state IS NOT NULL AND entity IS NOT NULL
),
paid AS (
  SELECT state, account, sum(amount) AS paid, count(DISTINCT entity) AS entity_count
  FROM rows GROUP BY state, account
),
people AS (
  SELECT state, sum(population) AS population
  FROM (SELECT state, entity, max(population) AS population FROM rows GROUP BY state, entity)
  GROUP BY state
)
SELECT p.state, p.account, p.paid, q.population, p.entity_count,
       round(p.paid / nullif(q.population, 0), 2) AS paid_per_capita
FROM paid p LEFT JOIN people q ON p.state = q.state

WITH {{classified}},
input AS (
  SELECT * FROM classified
  WHERE account_level = 'funcao' AND entity IS NOT NULL
    AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
),
people AS (SELECT entity AS e, year AS y, max(population) AS inhabitants FROM input GROUP BY ALL),
totals AS (
  SELECT entity, account, year,
         sum(amount) FILTER (stage = 'Despesas Empenhadas') AS committed,
         sum(amount) FILTER (stage = 'Despesas Pagas') AS paid,
         count(DISTINCT entity_name) AS entity_count, list(DISTINCT entity_name) AS entities
  FROM (SELECT *, entity AS entity_name FROM input)
  GROUP BY CUBE (entity, account, year)
  HAVING count(*) > 0
),
counted AS (
  SELECT t.* EXCLUDE (entities),
         (SELECT sum(inhabitants) FROM people WHERE y = t.year AND list_contains(t.entities, e))::BIGINT AS population
  FROM totals t
)
SELECT entity, account, year, committed, paid,
       round(paid::DOUBLE / nullif(committed::DOUBLE, 0) * 100 * 10) / 10 AS execution_pct,
       entity_count, population,
       round(paid::DOUBLE / nullif(population, 0) * 100) / 100 AS paid_per_capita
FROM counted

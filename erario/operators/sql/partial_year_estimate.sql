WITH {{classified}},
filed AS (SELECT DISTINCT entity_code, year FROM ledger WHERE entity_code IS NOT NULL),
payments AS (
  SELECT entity_code, left(trim(account, {{ws}}), 2) AS function_code, year, coalesce(sum(amount), 0) AS paid
  FROM classified
  WHERE account_level = 'funcao' AND stage = 'Despesas Pagas' AND entity_code IS NOT NULL GROUP BY ALL
),
matched AS (
  SELECT n.year, count(p.entity_code) AS matched_count
  FROM filed n LEFT JOIN filed p ON p.entity_code = n.entity_code AND p.year = n.year - 1
  GROUP BY n.year
),
current_year AS (
  SELECT function_code, year, sum(paid) AS paid,
         coalesce(sum(paid) FILTER ((entity_code, year - 1) IN (SELECT (entity_code, year) FROM filed)), 0) AS matched
  FROM payments GROUP BY ALL
),
year_before AS (
  SELECT function_code, year + 1 AS year,
         coalesce(sum(paid) FILTER ((entity_code, year + 1) IN (SELECT (entity_code, year) FROM filed)), 0) AS matched,
         coalesce(sum(paid) FILTER ((entity_code, year + 1) NOT IN (SELECT (entity_code, year) FROM filed)), 0) AS awaited
  FROM payments GROUP BY ALL
),
joined AS (
  SELECT c.function_code, c.year, c.paid, m.matched_count,
         c.matched::DOUBLE / nullif(b.matched, 0)::DOUBLE AS growth, coalesce(b.awaited, 0) AS awaited_prev
  FROM current_year c JOIN matched m USING (year) LEFT JOIN year_before b USING (function_code, year)
  WHERE c.year - 1 IN (SELECT year FROM filed)
)
SELECT *, CASE WHEN awaited_prev = 0 THEN paid::DOUBLE ELSE paid::DOUBLE + awaited_prev::DOUBLE * growth END AS estimated_paid
FROM joined

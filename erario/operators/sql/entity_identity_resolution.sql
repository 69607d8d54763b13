WITH RECURSIVE edges AS (
  SELECT DISTINCT entity, entity_code FROM ledger WHERE entity IS NOT NULL AND entity_code IS NOT NULL
),
reach(entity, other) AS (
  SELECT DISTINCT entity, entity FROM edges
  UNION
  SELECT r.entity, e2.entity
  FROM reach r JOIN edges e1 ON e1.entity = r.other JOIN edges e2 ON e2.entity_code = e1.entity_code
)
SELECT r.entity, min(e.entity_code) AS entity_id, count(DISTINCT r.other) AS component_names,
       count(DISTINCT e.entity_code) AS component_codes
FROM reach r JOIN edges e ON e.entity = r.other
GROUP BY r.entity

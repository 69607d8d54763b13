WITH {{classified}},
yearly AS (
  SELECT entity_code, left(trim(account, {{ws}}), 2) AS function_code, year,
         sum(amount) FILTER (stage = 'Despesas Empenhadas') AS committed,
         sum(amount) FILTER (stage = 'Despesas Pagas') AS paid,
         sum(amount) FILTER (starts_with(stage, 'Inscrição de Restos a Pagar')) AS carry_over
  FROM classified WHERE account_level = 'funcao' AND entity_code IS NOT NULL
  GROUP BY ALL
)
SELECT y.entity_code, y.function_code, y.year,
       (SELECT min(entity) FROM ledger l WHERE l.entity_code = y.entity_code) AS name,
       y.committed, y.paid, y.paid - y.committed AS excess, p.carry_over AS prior_carry_over,
       p.carry_over >= y.paid - y.committed AS is_covered
FROM yearly y
LEFT JOIN yearly p
  ON p.entity_code = y.entity_code AND p.function_code = y.function_code AND p.year = y.year - 1
WHERE y.paid > y.committed

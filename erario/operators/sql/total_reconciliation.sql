WITH {{classified}},
sums AS (
  SELECT entity, year, stage,
         sum(CASE WHEN account_level = 'agregado' THEN amount END) AS totals_amount,
         sum(CASE WHEN account_level = 'funcao' THEN amount END) AS functions_amount
  FROM classified
  WHERE entity IS NOT NULL AND account_level IN ('agregado', 'funcao')
  GROUP BY ALL
)
SELECT *, totals_amount - functions_amount AS difference FROM sums
WHERE (totals_amount IS NULL) <> (functions_amount IS NULL) OR totals_amount <> functions_amount

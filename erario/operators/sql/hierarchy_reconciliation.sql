WITH {{classified}},
coded AS (
  SELECT *, CASE WHEN account_level = 'agregado_subfuncao' THEN substr(trim(account, {{ws}}), 3, 2)
                 ELSE substr(trim(account, {{ws}}), 1, 2) END AS function_code
  FROM classified
  WHERE entity IS NOT NULL AND account_level IN ('funcao', 'subfuncao', 'agregado_subfuncao')
),
sums AS (
  SELECT entity, year, stage, function_code,
         sum(CASE WHEN account_level = 'funcao' THEN amount END) AS function_amount,
         sum(CASE WHEN account_level <> 'funcao' THEN amount END) AS parts_amount
  FROM coded GROUP BY ALL
)
SELECT *, function_amount - parts_amount AS difference FROM sums
WHERE (function_amount IS NULL) <> (parts_amount IS NULL) OR function_amount <> parts_amount

WITH {{classified}},
fvm AS (
  SELECT year, account,
         coalesce(sum(CASE WHEN contains(entity, 'Porto Alvorada') THEN amount END), 0) AS focus_paid,
         sign(sum(amount)) * ((abs(sum(amount)) * 200 + count(amount))::HUGEINT // (2 * count(amount))) / 100.0 AS mean_paid
  FROM classified
  WHERE stage = 'Despesas Pagas' AND account_level = 'funcao'
    AND (starts_with(account, '10 -') OR starts_with(account, '12 -'))
    AND year BETWEEN 2020 AND 2024
  GROUP BY year, account
)
SELECT year, account, focus_paid, mean_paid,
       CAST(focus_paid AS DOUBLE) / 1000000 AS focus_scaled, mean_paid / 1000000 AS mean_scaled
FROM fvm

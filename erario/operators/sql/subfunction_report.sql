WITH {{classified}}, {{reference_year}}
SELECT account, sum(amount) AS paid, CAST(sum(amount) AS DOUBLE) / 1000000000 AS paid_scaled
FROM classified
WHERE stage = 'Despesas Pagas' AND account_level = 'subfuncao'
  AND starts_with(account, '10.') AND year = (SELECT year FROM ref)
GROUP BY account

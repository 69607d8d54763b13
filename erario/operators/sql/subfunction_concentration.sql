WITH {{classified}}, {{reference_year}},
per_account AS (
  SELECT substr(trim(account, {{ws}}), 1, 2) AS function_code, account, sum(amount) AS paid
  FROM classified
  WHERE stage = 'Despesas Pagas' AND account_level = 'subfuncao' AND year = (SELECT year FROM ref)
  GROUP BY ALL
)
SELECT function_code,
       arg_min(account, (-paid, account)) FILTER (WHERE paid IS NOT NULL) AS top_account,
       max(paid) / nullif(sum(paid), 0) * 100 AS top_share_pct,
       count(DISTINCT account) AS subfunction_count
FROM per_account GROUP BY function_code HAVING max(paid) IS NOT NULL

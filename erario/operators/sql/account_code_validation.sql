WITH {{classified}},
labels AS (
  SELECT account, account_level, count(*) AS row_count,
         substr(trim(account, {{ws}}), 1, 2) AS fcode,
         CASE WHEN account_level = 'subfuncao' THEN substr(trim(account, {{ws}}), 4, 3) END AS scode,
         trim(substr(trim(account, {{ws}}), strpos(trim(account, {{ws}}), '-') + 1), {{ws}}) AS name
  FROM classified WHERE account_level IN ('funcao', 'subfuncao')
  GROUP BY account, account_level
),
checked AS (
  SELECT l.account, l.account_level, l.row_count,
         CASE WHEN f.function_name IS NULL THEN 'unknown_function'
              WHEN l.account_level = 'subfuncao' AND s.subfunction_name IS NULL THEN 'unknown_subfunction'
              WHEN l.name IS DISTINCT FROM (CASE WHEN l.account_level = 'subfuncao' THEN s.subfunction_name
                                                 ELSE f.function_name END) THEN 'name_mismatch'
         END AS problem
  FROM labels l
  LEFT JOIN budget_functions f ON f.function_code = l.fcode
  LEFT JOIN budget_subfunctions s ON s.subfunction_code = l.scode
)
SELECT account, account_level, problem, row_count FROM checked WHERE problem IS NOT NULL

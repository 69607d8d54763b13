WITH {{classified}}, {{reference_year}}, {{per_capita}}
SELECT entity, account, population, paid, paid_per_capita,
       replace(replace(entity, 'Prefeitura Municipal de ', ''), 'Prefeitura Municipal do ', '') AS short_name,
       coalesce(contains(entity, 'Porto Alvorada'), false) AS is_focus,
       CAST(row_number() OVER (PARTITION BY account ORDER BY paid_per_capita DESC NULLS LAST, entity, population)
            AS INTEGER) AS position,
       max(paid_per_capita) OVER (PARTITION BY account) AS account_max,
       'R$ ' || format('{:,}', CAST(round_even(paid_per_capita, 0) AS BIGINT)) AS label
FROM pc WHERE starts_with(account, '10 -') OR starts_with(account, '12 -')

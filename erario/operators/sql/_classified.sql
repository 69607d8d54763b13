classified AS (
  SELECT *, CASE
    WHEN trim(account, {{ws}}) IN ('Despesas Exceto Intraorçamentárias', 'Despesas Intraorçamentárias')
      THEN 'agregado'
    WHEN starts_with(trim(account, {{ws}}), 'FU') AND contains(trim(account, {{ws}}), 'Demais Subfunções')
      THEN 'agregado_subfuncao'
    WHEN regexp_matches(trim(account, {{ws}}), '^[0-9]{2}\.[0-9]{3}{{wsc}}*-') THEN 'subfuncao'
    WHEN regexp_matches(trim(account, {{ws}}), '^[0-9]{2}{{wsc}}*-') THEN 'funcao'
    ELSE 'outro'
  END AS account_level
  FROM ledger
)

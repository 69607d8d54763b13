WITH t AS (
  SELECT entity, year, amount, trim(account, {{ws}}) AS label FROM ledger
  WHERE stage = 'Despesas Pagas' AND entity IS NOT NULL
    AND trim(account, {{ws}}) IN ('Despesas Intraorçamentárias', 'Despesas Exceto Intraorçamentárias')
),
sums AS (
  SELECT entity, year,
         sum(CASE WHEN label = 'Despesas Intraorçamentárias' THEN amount END) AS intra,
         sum(CASE WHEN label = 'Despesas Exceto Intraorçamentárias' THEN amount END) AS other
  FROM t GROUP BY entity, year
)
SELECT entity, year, intra, other, intra / nullif(intra + other, 0) * 100 AS intra_pct FROM sums

sums AS (
  SELECT entity, account, year,
         sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
         sum(CASE WHEN stage = 'Despesas Liquidadas' THEN amount END) AS settled,
         sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid,
         sum(CASE WHEN stage = 'Inscrição de Restos a Pagar Não Processados' THEN amount END) AS carry_unprocessed,
         sum(CASE WHEN stage = 'Inscrição de Restos a Pagar Processados' THEN amount END) AS carry_processed
  FROM classified WHERE account_level = 'funcao' AND entity IS NOT NULL
  GROUP BY ALL
)

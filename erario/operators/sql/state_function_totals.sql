WITH {{classified}}
SELECT state, year, account,
       sum(CASE WHEN stage = 'Despesas Empenhadas' THEN amount END) AS committed,
       sum(CASE WHEN stage = 'Despesas Pagas' THEN amount END) AS paid,
       count(DISTINCT entity) AS entity_count
FROM classified WHERE account_level = 'funcao' AND state IS NOT NULL
GROUP BY state, year, account

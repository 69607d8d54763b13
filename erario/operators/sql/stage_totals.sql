WITH {{classified}}
SELECT year, stage, sum(amount) AS amount, count(*) AS row_count, count(DISTINCT entity) AS entity_count
FROM classified WHERE account_level = 'funcao'
GROUP BY year, stage ORDER BY year, stage

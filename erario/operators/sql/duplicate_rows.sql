SELECT entity, entity_code, state, population, stage, account, account_id, amount, year, count(*) AS copies
FROM ledger GROUP BY ALL HAVING count(*) >= 2

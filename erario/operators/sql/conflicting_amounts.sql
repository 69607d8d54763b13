SELECT entity, year, stage, account, count(DISTINCT amount) AS amount_count, count(*) AS row_count,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM ledger GROUP BY entity, year, stage, account HAVING count(DISTINCT amount) >= 2

SELECT 'entity' AS column_name, count(*) AS row_count, count(*) - count(entity) AS null_count, count(DISTINCT entity) AS distinct_count FROM ledger
UNION ALL SELECT 'entity_code', count(*), count(*) - count(entity_code), count(DISTINCT entity_code) FROM ledger
UNION ALL SELECT 'state', count(*), count(*) - count(state), count(DISTINCT state) FROM ledger
UNION ALL SELECT 'population', count(*), count(*) - count(population), count(DISTINCT population) FROM ledger
UNION ALL SELECT 'stage', count(*), count(*) - count(stage), count(DISTINCT stage) FROM ledger
UNION ALL SELECT 'account', count(*), count(*) - count(account), count(DISTINCT account) FROM ledger
UNION ALL SELECT 'account_id', count(*), count(*) - count(account_id), count(DISTINCT account_id) FROM ledger
UNION ALL SELECT 'amount', count(*), count(*) - count(amount), count(DISTINCT amount) FROM ledger
UNION ALL SELECT 'year', count(*), count(*) - count(year), count(DISTINCT year) FROM ledger

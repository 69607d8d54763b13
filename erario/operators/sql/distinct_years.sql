SELECT DISTINCT year FROM ledger ORDER BY year

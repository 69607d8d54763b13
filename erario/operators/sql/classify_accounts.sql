WITH {{classified}}
SELECT account, any_value(account_level) AS account_level, count(*) AS row_count
FROM classified GROUP BY account

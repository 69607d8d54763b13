WITH {{classified}}
SELECT substr(trim(account, {{ws}}), 4, 3) AS subfunction_code,
       count(DISTINCT substr(trim(account, {{ws}}), 1, 2)) AS function_count,
       count(DISTINCT entity) AS entity_count, count(*) AS row_count
FROM classified WHERE account_level = 'subfuncao'
GROUP BY 1 HAVING count(DISTINCT substr(trim(account, {{ws}}), 1, 2)) >= 2

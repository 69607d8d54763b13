SELECT entity_code, count(DISTINCT entity) AS name_count,
       list_sort(list(DISTINCT entity)) AS names, list_sort(list(DISTINCT year)) AS years
FROM ledger WHERE entity_code IS NOT NULL AND entity IS NOT NULL
GROUP BY entity_code HAVING count(DISTINCT entity) >= 2

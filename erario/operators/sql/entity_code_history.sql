SELECT entity_code, year, list_sort(list(DISTINCT entity) FILTER (WHERE entity IS NOT NULL)) AS names,
       list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS states, count(*) AS row_count
FROM ledger WHERE entity_code IS NOT NULL
GROUP BY entity_code, year

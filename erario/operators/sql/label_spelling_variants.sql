WITH labels AS (
  SELECT account, count(*) AS row_count FROM ledger WHERE account IS NOT NULL GROUP BY account
),
norm AS (
  SELECT account, row_count,
         regexp_replace(trim(nfc_normalize(account), {{ws}}), '^([^-]*?){{wsc}}*-{{wsc}}*', '\1 - ') AS normalized
  FROM labels
)
SELECT normalized, count(DISTINCT account) AS variant_count, list_sort(list(account)) AS variants,
       sum(row_count) AS row_count
FROM norm GROUP BY normalized HAVING count(DISTINCT account) >= 2

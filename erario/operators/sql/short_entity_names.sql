SELECT DISTINCT entity,
       replace(replace(entity, 'Prefeitura Municipal de ', ''), 'Prefeitura Municipal do ', '') AS short_name
FROM ledger WHERE entity IS NOT NULL

WITH {{classified}}, {{five_stage_sums}}
SELECT entity, account, year, committed, settled, paid, carry_unprocessed, carry_processed,
       round(paid / committed * 100, 1) AS execution_pct
FROM sums
WHERE committed IS NOT NULL AND paid IS NOT NULL AND committed > 0 AND paid > committed

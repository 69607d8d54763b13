WITH {{classified}}, {{five_stage_sums}},
checked AS (
  SELECT entity, year, account, committed, settled, paid, carry_unprocessed, carry_processed,
         carry_unprocessed = committed - settled AS unprocessed_ok,
         carry_processed = settled - paid AS processed_ok
  FROM sums
  WHERE committed IS NOT NULL AND settled IS NOT NULL AND paid IS NOT NULL
    AND carry_unprocessed IS NOT NULL AND carry_processed IS NOT NULL
)
SELECT * FROM checked WHERE NOT (unprocessed_ok AND processed_ok)

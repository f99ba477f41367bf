-- Repeatable 2:1 train/eval split by the MD5 of the example id.
SELECT DISTINCT example_id,
  CASE WHEN ('0x' || substr(md5(CAST(example_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 2.0 / 3 THEN 'train' ELSE 'eval' END AS split
FROM kpi_examples

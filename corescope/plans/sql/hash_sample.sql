-- Repeatable 10% sample by the MD5 of 'sample:' and the example id.
SELECT * FROM kpi_examples
WHERE ('0x' || substr(md5('sample:' || CAST(example_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.1

WITH s AS (SELECT id FROM suppliers WHERE name IS NOT NULL),
complete AS (SELECT id, code FROM gri_indicators WHERE code IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL),
i AS (SELECT id FROM complete c WHERE NOT EXISTS (SELECT 1 FROM complete o WHERE o.code = c.code AND o.id < c.id)),
a AS (SELECT id FROM esg_assessments WHERE supplier_id IN (SELECT id FROM s) AND indicator_id IN (SELECT id FROM i)),
e AS (SELECT id FROM evidence_files WHERE filename IS NOT NULL AND (assessment_id IS NULL OR assessment_id IN (SELECT id FROM a))),
counts AS (
  SELECT 'suppliers' AS table_name, (SELECT count(*) FROM suppliers) AS rows_read, (SELECT count(*) FROM s) AS rows_stored
  UNION ALL SELECT 'gri_indicators', (SELECT count(*) FROM gri_indicators), (SELECT count(*) FROM i)
  UNION ALL SELECT 'esg_assessments', (SELECT count(*) FROM esg_assessments), (SELECT count(*) FROM a)
  UNION ALL SELECT 'evidence_files', (SELECT count(*) FROM evidence_files), (SELECT count(*) FROM e)
)
SELECT table_name, rows_read, rows_stored, rows_read - rows_stored AS rows_refused FROM counts

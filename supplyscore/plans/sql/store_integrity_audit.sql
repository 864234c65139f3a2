WITH rules AS (
  SELECT * FROM (VALUES
    ('suppliers', 'missing value'), ('suppliers', 'duplicate id'),
    ('gri_indicators', 'missing value'), ('gri_indicators', 'duplicate code'), ('gri_indicators', 'duplicate id'),
    ('esg_assessments', 'orphan supplier'), ('esg_assessments', 'orphan indicator'), ('esg_assessments', 'duplicate id'),
    ('evidence_files', 'missing value'), ('evidence_files', 'orphan assessment'), ('evidence_files', 'duplicate id')
  ) t(table_name, rule)
), v AS (
  SELECT 'suppliers' AS table_name, 'missing value' AS rule, count(*) AS n FROM suppliers WHERE name IS NULL
  UNION ALL SELECT 'suppliers', 'duplicate id', count(*) FROM suppliers WHERE id IN (SELECT id FROM suppliers GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'gri_indicators', 'missing value', count(*) FROM gri_indicators WHERE code IS NULL OR name IS NULL OR category IS NULL
  UNION ALL SELECT 'gri_indicators', 'duplicate code', count(*) FROM gri_indicators WHERE code IN (SELECT code FROM gri_indicators GROUP BY code HAVING count(*) > 1)
  UNION ALL SELECT 'gri_indicators', 'duplicate id', count(*) FROM gri_indicators WHERE id IN (SELECT id FROM gri_indicators GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'esg_assessments', 'orphan supplier', count(*) FROM esg_assessments a WHERE a.supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.id = a.supplier_id)
  UNION ALL SELECT 'esg_assessments', 'orphan indicator', count(*) FROM esg_assessments a WHERE a.indicator_id IS NULL OR NOT EXISTS (SELECT 1 FROM gri_indicators g WHERE g.id = a.indicator_id)
  UNION ALL SELECT 'esg_assessments', 'duplicate id', count(*) FROM esg_assessments WHERE id IN (SELECT id FROM esg_assessments GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'evidence_files', 'missing value', count(*) FROM evidence_files WHERE filename IS NULL
  UNION ALL SELECT 'evidence_files', 'orphan assessment', count(*) FROM evidence_files e WHERE e.assessment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM esg_assessments a WHERE a.id = e.assessment_id)
  UNION ALL SELECT 'evidence_files', 'duplicate id', count(*) FROM evidence_files WHERE id IN (SELECT id FROM evidence_files GROUP BY id HAVING count(*) > 1)
), sizes AS (
  SELECT 'suppliers' AS table_name, count(*) AS n FROM suppliers
  UNION ALL SELECT 'gri_indicators', count(*) FROM gri_indicators
  UNION ALL SELECT 'esg_assessments', count(*) FROM esg_assessments
  UNION ALL SELECT 'evidence_files', count(*) FROM evidence_files
)
SELECT r.table_name, r.rule, CAST(s.n AS BIGINT) AS table_rows, CAST(coalesce(v.n, 0) AS BIGINT) AS violating_rows
FROM rules r JOIN sizes s USING (table_name) LEFT JOIN v USING (table_name, rule)

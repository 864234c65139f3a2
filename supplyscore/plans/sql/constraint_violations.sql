SELECT DISTINCT * FROM (
  SELECT 'suppliers' AS table_name, id AS row_id, 'missing value' AS rule FROM suppliers WHERE name IS NULL
  UNION ALL SELECT 'gri_indicators', id, 'missing value' FROM gri_indicators WHERE code IS NULL OR name IS NULL OR category IS NULL
  UNION ALL SELECT 'evidence_files', id, 'missing value' FROM evidence_files WHERE filename IS NULL
  UNION ALL SELECT 'esg_assessments', id, 'orphan supplier' FROM esg_assessments a
            WHERE a.supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.id = a.supplier_id)
  UNION ALL SELECT 'esg_assessments', id, 'orphan indicator' FROM esg_assessments a
            WHERE a.indicator_id IS NULL OR NOT EXISTS (SELECT 1 FROM gri_indicators g WHERE g.id = a.indicator_id)
  UNION ALL SELECT 'evidence_files', id, 'orphan assessment' FROM evidence_files e
            WHERE e.assessment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM esg_assessments a WHERE a.id = e.assessment_id)
  UNION ALL SELECT 'gri_indicators', id, 'duplicate code' FROM gri_indicators
            WHERE code IN (SELECT code FROM gri_indicators GROUP BY code HAVING count(*) > 1)
  UNION ALL SELECT 'suppliers', id, 'duplicate id' FROM suppliers WHERE id IN (SELECT id FROM suppliers GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'gri_indicators', id, 'duplicate id' FROM gri_indicators WHERE id IN (SELECT id FROM gri_indicators GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'esg_assessments', id, 'duplicate id' FROM esg_assessments WHERE id IN (SELECT id FROM esg_assessments GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'evidence_files', id, 'duplicate id' FROM evidence_files WHERE id IN (SELECT id FROM evidence_files GROUP BY id HAVING count(*) > 1)
) v

WITH enriched AS (
  SELECT a.id, s.name AS supplier_name, g.code AS indicator_code, g.name AS indicator_name,
         g.category, a.score, a.evidence_notes, a.assessed_date, a.assessor,
         a.supplier_id, a.indicator_id
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
)
SELECT * FROM enriched

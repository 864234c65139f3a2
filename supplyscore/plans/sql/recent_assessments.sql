WITH enriched AS (
  SELECT a.id, s.name AS supplier_name, g.code AS indicator_code, g.name AS indicator_name, g.category, a.score, a.assessed_date, a.assessor
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
)
SELECT id, supplier_name, indicator_code, indicator_name, category, score, assessor, assessed_date
FROM enriched ORDER BY id DESC LIMIT 50

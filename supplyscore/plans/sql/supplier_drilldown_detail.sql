WITH enriched AS (
  SELECT a.id, s.name AS supplier_name, g.code AS indicator_code, g.name AS indicator_name, g.category, a.score, a.assessed_date, a.assessor, a.supplier_id
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
), chosen AS (SELECT max(id) AS supplier_id FROM suppliers GROUP BY name)
SELECT supplier_name, id, indicator_code, indicator_name, category, score, assessor, assessed_date
FROM enriched WHERE supplier_id IN (SELECT supplier_id FROM chosen)

WITH enriched AS (
  SELECT s.name AS supplier_name, g.category, a.score
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
), category_scores AS (
  SELECT supplier_name, category, avg(score) AS avg_score
  FROM enriched GROUP BY supplier_name, category
)
SELECT supplier_name, category, avg_score, CASE WHEN avg_score IS NULL THEN NULL WHEN avg_score < 30 THEN 'Critical' WHEN avg_score < 50 THEN 'High' WHEN avg_score < 70 THEN 'Medium' WHEN avg_score < 85 THEN 'Good' ELSE 'Excellent' END AS risk_level FROM category_scores

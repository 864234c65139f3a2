WITH enriched AS (
  SELECT s.name AS supplier_name, g.category, a.score
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
), category_scores AS (
  SELECT supplier_name, category, avg(score) AS avg_score
  FROM enriched GROUP BY supplier_name, category
), scored AS (SELECT * FROM category_scores WHERE avg_score IS NOT NULL),
names AS (SELECT DISTINCT supplier_name FROM scored),
cats AS (SELECT DISTINCT category FROM scored)
SELECT n.supplier_name, c.category, coalesce(s.avg_score, 0.0) AS heat
FROM names n CROSS JOIN cats c
LEFT JOIN scored s ON s.supplier_name = n.supplier_name AND s.category = c.category

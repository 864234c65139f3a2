WITH enriched AS (
  SELECT g.category, a.score
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
)
SELECT category, CAST(count(*) AS BIGINT) AS assessment_count, avg(score) AS mean_score
FROM enriched GROUP BY category

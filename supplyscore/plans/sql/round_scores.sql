WITH enriched AS (
  SELECT s.name AS supplier_name, g.category, a.score
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
), category_scores AS (
  SELECT supplier_name, category, avg(score) AS avg_score
  FROM enriched GROUP BY supplier_name, category
)
SELECT supplier_name, category, round_even(avg_score * 100, 0) / 100 AS score_2dp, round_even(avg_score * 10, 0) / 10 AS score_1dp FROM category_scores WHERE avg_score IS NOT NULL

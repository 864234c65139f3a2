WITH enriched AS (
  SELECT s.name AS supplier_name, a.score, a.assessed_date
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
), parsed AS (SELECT CASE WHEN regexp_full_match(assessed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(assessed_date AS TIMESTAMP) END AS assessed_at, supplier_name, score FROM enriched)
SELECT assessed_at, supplier_name, avg(score) AS mean_score
FROM parsed WHERE assessed_at IS NOT NULL AND score IS NOT NULL
GROUP BY assessed_at, supplier_name

WITH r AS (
  SELECT CAST(CASE WHEN regexp_full_match(assessed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(assessed_date AS TIMESTAMP) END AS DATE) AS day, g.category, a.score
  FROM esg_assessments a JOIN gri_indicators g ON g.id = a.indicator_id
)
SELECT day, category, CAST(count(*) AS BIGINT) AS assessment_count, avg(score) AS mean_score
FROM r WHERE day IS NOT NULL GROUP BY day, category

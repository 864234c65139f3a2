WITH r AS (
  SELECT a.indicator_id, a.score FROM esg_assessments a JOIN suppliers s ON s.id = a.supplier_id
)
SELECT g.code AS indicator_code, g.name AS indicator_name, g.category,
       CAST(count(r.indicator_id) AS BIGINT) AS assessments, CAST(count(r.score) AS BIGINT) AS scored,
       avg(r.score) AS mean_score, min(r.score) AS min_score, max(r.score) AS max_score,
       CAST(count(*) FILTER (WHERE r.score < 0 OR r.score > 100) AS BIGINT) AS out_of_range
FROM gri_indicators g LEFT JOIN r ON r.indicator_id = g.id
GROUP BY g.id, g.code, g.name, g.category

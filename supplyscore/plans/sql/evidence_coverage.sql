WITH files AS (
  SELECT assessment_id, count(*) AS n FROM evidence_files GROUP BY assessment_id
), claims AS (
  SELECT s.name AS supplier_name, g.category, f.n, CASE WHEN NOT isnan(a.score) THEN a.score END AS score
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
  LEFT JOIN files f ON f.assessment_id = a.id
)
SELECT supplier_name, category, count(*) AS assessments, count(n) AS backed_assessments,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS evidence_files, count(n) / count(*) AS backed_share,
       avg(score) AS avg_score, avg(score) FILTER (WHERE n IS NOT NULL) AS backed_avg_score
FROM claims GROUP BY supplier_name, category

WITH enriched AS (
  SELECT s.name AS supplier_name, g.category, a.score
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
), category_scores AS (
  SELECT supplier_name, category, avg(score) AS avg_score
  FROM enriched GROUP BY supplier_name, category
), means AS (
  SELECT supplier_name,
         coalesce(max(avg_score) FILTER (WHERE category = 'Environmental'), 0.0) AS e,
         coalesce(max(avg_score) FILTER (WHERE category = 'Social'), 0.0) AS s,
         coalesce(max(avg_score) FILTER (WHERE category = 'Governance'), 0.0) AS g
  FROM category_scores WHERE avg_score IS NOT NULL GROUP BY supplier_name
), overall AS (
  SELECT supplier_name,
         round_even(e * 100, 0) / 100 AS environmental_score,
         round_even(s * 100, 0) / 100 AS social_score,
         round_even(g * 100, 0) / 100 AS governance_score,
         round_even((0.40e0 * e + 0.35e0 * s + 0.25e0 * g) * 100, 0) / 100 AS overall_score
  FROM means
), overall_scores AS (
  SELECT *, CASE WHEN overall_score < 30 THEN 'Critical' WHEN overall_score < 50 THEN 'High'
                 WHEN overall_score < 70 THEN 'Medium' WHEN overall_score < 85 THEN 'Good'
                 ELSE 'Excellent' END AS risk_level
  FROM overall
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM suppliers) AS registered_suppliers,
       (SELECT CAST(count(*) AS BIGINT) FROM enriched) AS assessment_count,
       coalesce(sum(CAST(round_even(overall_score * 100, 0) AS BIGINT)) / (count(*) * 100.0), 0.0) AS average_overall,
       CAST(count(*) FILTER (WHERE risk_level = 'Critical') AS BIGINT) AS critical,
       CAST(count(*) FILTER (WHERE risk_level = 'High') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE risk_level = 'Medium') AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE risk_level = 'Good') AS BIGINT) AS good,
       CAST(count(*) FILTER (WHERE risk_level = 'Excellent') AS BIGINT) AS excellent,
       CAST(count(*) FILTER (WHERE risk_level IN ('Critical', 'High')) AS BIGINT) AS at_risk,
       sum(CAST(round_even(environmental_score * 100, 0) AS BIGINT)) / (count(*) * 100.0) AS avg_environmental,
       sum(CAST(round_even(social_score * 100, 0) AS BIGINT)) / (count(*) * 100.0) AS avg_social,
       sum(CAST(round_even(governance_score * 100, 0) AS BIGINT)) / (count(*) * 100.0) AS avg_governance
FROM overall_scores

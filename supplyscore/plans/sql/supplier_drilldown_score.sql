WITH enriched AS (
  SELECT s.name AS supplier_name, g.category, a.score, a.supplier_id
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
), cs AS (
  SELECT supplier_id, any_value(supplier_name) AS supplier_name, category, avg(score) AS avg_score
  FROM enriched GROUP BY supplier_id, category
), means AS (
  SELECT supplier_id, any_value(supplier_name) AS supplier_name,
         coalesce(max(avg_score) FILTER (WHERE category = 'Environmental'), 0.0) AS e,
         coalesce(max(avg_score) FILTER (WHERE category = 'Social'), 0.0) AS s,
         coalesce(max(avg_score) FILTER (WHERE category = 'Governance'), 0.0) AS g
  FROM cs WHERE avg_score IS NOT NULL GROUP BY supplier_id
), overall AS (
  SELECT supplier_id, supplier_name,
         round_even(e * 100, 0) / 100 AS environmental_score,
         round_even(s * 100, 0) / 100 AS social_score,
         round_even(g * 100, 0) / 100 AS governance_score,
         round_even((0.40e0 * e + 0.35e0 * s + 0.25e0 * g) * 100, 0) / 100 AS overall_score
  FROM means
)
SELECT *, CASE WHEN overall_score IS NULL THEN NULL WHEN overall_score < 30 THEN 'Critical' WHEN overall_score < 50 THEN 'High' WHEN overall_score < 70 THEN 'Medium' WHEN overall_score < 85 THEN 'Good' ELSE 'Excellent' END AS risk_level FROM overall

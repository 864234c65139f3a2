WITH enriched AS (
  SELECT a.id, s.name AS supplier_name, g.category, a.score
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
), latest AS (
  SELECT name AS supplier_name, nullif(lower(regexp_replace(regexp_replace(sector, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '')), '') AS sector
  FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY id DESC) AS r FROM suppliers) WHERE r = 1
)
SELECT l.sector, CAST(count(*) AS BIGINT) AS suppliers,
       sum(CAST(round_even(o.overall_score * 100, 0) AS BIGINT)) / (count(*) * 100.0) AS average_overall,
       CAST(count(*) FILTER (WHERE o.risk_level = 'Critical') AS BIGINT) AS critical,
       CAST(count(*) FILTER (WHERE o.risk_level = 'High') AS BIGINT) AS high,
       CAST(count(*) FILTER (WHERE o.risk_level = 'Medium') AS BIGINT) AS medium,
       CAST(count(*) FILTER (WHERE o.risk_level = 'Good') AS BIGINT) AS good,
       CAST(count(*) FILTER (WHERE o.risk_level = 'Excellent') AS BIGINT) AS excellent,
       CAST(count(*) FILTER (WHERE o.risk_level IN ('Critical', 'High')) AS BIGINT) AS at_risk
FROM overall_scores o LEFT JOIN latest l ON l.supplier_name = o.supplier_name
GROUP BY l.sector

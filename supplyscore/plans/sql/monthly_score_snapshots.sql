WITH enriched AS (
  SELECT s.name AS supplier_name, g.category, a.score, a.assessed_date
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
), parsed AS (
  SELECT supplier_name, category, score, CAST(date_trunc('month', CASE WHEN regexp_full_match(assessed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(assessed_date AS TIMESTAMP) END) AS DATE) AS month FROM enriched
), dated AS (SELECT * FROM parsed WHERE month IS NOT NULL),
months AS (
  SELECT CAST(m AS DATE) AS month FROM (SELECT min(month) AS lo, max(month) AS hi FROM dated) r,
  LATERAL unnest(generate_series(r.lo, r.hi, INTERVAL 1 MONTH)) t(m)
), cs AS (
  SELECT m.month, d.supplier_name, d.category, avg(d.score) AS avg_score
  FROM months m JOIN dated d ON d.month <= m.month
  GROUP BY m.month, d.supplier_name, d.category
), means AS (
  SELECT month, supplier_name,
         coalesce(max(avg_score) FILTER (WHERE category = 'Environmental'), 0.0) AS e,
         coalesce(max(avg_score) FILTER (WHERE category = 'Social'), 0.0) AS s,
         coalesce(max(avg_score) FILTER (WHERE category = 'Governance'), 0.0) AS g
  FROM cs WHERE avg_score IS NOT NULL GROUP BY month, supplier_name
), overall AS (
  SELECT month, supplier_name, round_even((0.40e0 * e + 0.35e0 * s + 0.25e0 * g) * 100, 0) / 100 AS overall_score FROM means
)
SELECT month, supplier_name, overall_score,
       CASE WHEN overall_score < 30 THEN 'Critical' WHEN overall_score < 50 THEN 'High'
            WHEN overall_score < 70 THEN 'Medium' WHEN overall_score < 85 THEN 'Good' ELSE 'Excellent' END AS risk_level
FROM overall

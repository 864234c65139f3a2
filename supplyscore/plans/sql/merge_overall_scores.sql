WITH enriched AS (
  SELECT a.id, s.name AS supplier_name, g.category, a.score
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
), cut AS (SELECT max(id) - (max(id) - min(id)) // 10 AS c FROM esg_assessments),
old_rows AS (SELECT * FROM enriched WHERE id <= (SELECT c FROM cut)),
now_cs AS (SELECT supplier_name, category, avg(score) AS avg_score FROM enriched GROUP BY supplier_name, category),
now_m AS (
  SELECT supplier_name,
         coalesce(max(avg_score) FILTER (WHERE category = 'Environmental'), 0.0) AS e,
         coalesce(max(avg_score) FILTER (WHERE category = 'Social'), 0.0) AS s,
         coalesce(max(avg_score) FILTER (WHERE category = 'Governance'), 0.0) AS g
  FROM now_cs WHERE avg_score IS NOT NULL GROUP BY supplier_name
),
now_o AS (
  SELECT supplier_name, round_even(e * 100, 0) / 100 AS environmental_score, round_even(s * 100, 0) / 100 AS social_score,
         round_even(g * 100, 0) / 100 AS governance_score,
         round_even((0.40e0 * e + 0.35e0 * s + 0.25e0 * g) * 100, 0) / 100 AS overall_score
  FROM now_m
),
now AS (
  SELECT *, CASE WHEN overall_score < 30 THEN 'Critical' WHEN overall_score < 50 THEN 'High'
                 WHEN overall_score < 70 THEN 'Medium' WHEN overall_score < 85 THEN 'Good' ELSE 'Excellent' END AS risk_level
  FROM now_o
), before_cs AS (SELECT supplier_name, category, avg(score) AS avg_score FROM old_rows GROUP BY supplier_name, category),
before_m AS (
  SELECT supplier_name,
         coalesce(max(avg_score) FILTER (WHERE category = 'Environmental'), 0.0) AS e,
         coalesce(max(avg_score) FILTER (WHERE category = 'Social'), 0.0) AS s,
         coalesce(max(avg_score) FILTER (WHERE category = 'Governance'), 0.0) AS g
  FROM before_cs WHERE avg_score IS NOT NULL GROUP BY supplier_name
),
before_o AS (
  SELECT supplier_name, round_even(e * 100, 0) / 100 AS environmental_score, round_even(s * 100, 0) / 100 AS social_score,
         round_even(g * 100, 0) / 100 AS governance_score,
         round_even((0.40e0 * e + 0.35e0 * s + 0.25e0 * g) * 100, 0) / 100 AS overall_score
  FROM before_m
),
before AS (
  SELECT *, CASE WHEN overall_score < 30 THEN 'Critical' WHEN overall_score < 50 THEN 'High'
                 WHEN overall_score < 70 THEN 'Medium' WHEN overall_score < 85 THEN 'Good' ELSE 'Excellent' END AS risk_level
  FROM before_o
)
SELECT n.supplier_name, n.environmental_score, n.social_score, n.governance_score, n.overall_score, n.risk_level,
       CASE WHEN b.supplier_name IS NULL THEN 'inserted'
            WHEN n.environmental_score IS DISTINCT FROM b.environmental_score OR n.social_score IS DISTINCT FROM b.social_score
              OR n.governance_score IS DISTINCT FROM b.governance_score OR n.overall_score IS DISTINCT FROM b.overall_score
              OR n.risk_level IS DISTINCT FROM b.risk_level THEN 'updated'
            ELSE 'unchanged' END AS change
FROM now n LEFT JOIN before b ON b.supplier_name = n.supplier_name

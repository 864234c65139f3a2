WITH r AS (
  SELECT nullif(regexp_replace(regexp_replace(a.assessor, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '') AS assessor, s.name AS supplier_name, a.score, CASE WHEN regexp_full_match(assessed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(assessed_date AS TIMESTAMP) END AS assessed_at
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
)
SELECT assessor, CAST(count(*) AS BIGINT) AS assessments, CAST(count(DISTINCT supplier_name) AS BIGINT) AS suppliers,
       CAST(count(score) AS BIGINT) AS scored, avg(score) AS mean_score,
       min(assessed_at) AS first_assessed_at, max(assessed_at) AS last_assessed_at
FROM r GROUP BY assessor

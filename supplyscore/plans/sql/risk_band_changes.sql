WITH enriched AS (
  SELECT a.id, s.name AS supplier_name, g.category, a.score
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
), running AS (
  SELECT supplier_name, id, score,
         sum(CASE WHEN score IS NOT NULL THEN 1 ELSE 0 END) OVER w AS any_n,
         sum(CASE WHEN category = 'Environmental' THEN score END) OVER w AS t_e,
         sum(CASE WHEN category = 'Environmental' AND score IS NOT NULL THEN 1 ELSE 0 END) OVER w AS n_e,
         sum(CASE WHEN category = 'Social' THEN score END) OVER w AS t_s,
         sum(CASE WHEN category = 'Social' AND score IS NOT NULL THEN 1 ELSE 0 END) OVER w AS n_s,
         sum(CASE WHEN category = 'Governance' THEN score END) OVER w AS t_g,
         sum(CASE WHEN category = 'Governance' AND score IS NOT NULL THEN 1 ELSE 0 END) OVER w AS n_g
  FROM enriched
  WINDOW w AS (PARTITION BY supplier_name ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), scored AS (
  SELECT supplier_name, id, score, any_n,
         round_even((0.40e0 * CASE WHEN n_e > 0 THEN t_e / n_e ELSE 0.0 END
                   + 0.35e0 * CASE WHEN n_s > 0 THEN t_s / n_s ELSE 0.0 END
                   + 0.25e0 * CASE WHEN n_g > 0 THEN t_g / n_g ELSE 0.0 END) * 100, 0) / 100 AS overall_score
  FROM running
), banded AS (
  SELECT *, CASE WHEN any_n = 0 THEN NULL WHEN overall_score < 30 THEN 'Critical' WHEN overall_score < 50 THEN 'High'
                 WHEN overall_score < 70 THEN 'Medium' WHEN overall_score < 85 THEN 'Good' ELSE 'Excellent' END AS band
  FROM scored
), changes AS (
  SELECT *, lag(band) OVER (PARTITION BY supplier_name ORDER BY id) AS previous_band FROM banded
)
SELECT supplier_name, id AS assessment_id, previous_band, band AS new_band, overall_score
FROM changes WHERE score IS NOT NULL AND band IS DISTINCT FROM previous_band

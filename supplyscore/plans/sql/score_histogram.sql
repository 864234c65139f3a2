WITH enriched AS (
  SELECT a.score
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
), bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 21) t(b)),
counts AS (
  SELECT CAST(least(floor(score / 5) + 1, 20) AS INTEGER) AS bin, count(*) AS n
  FROM enriched WHERE score BETWEEN 0 AND 100 GROUP BY 1
)
SELECT b.bin, (b.bin - 1) * 5.0 AS lower, b.bin * 5.0 AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS assessment_count
FROM bins b LEFT JOIN counts c ON c.bin = b.bin

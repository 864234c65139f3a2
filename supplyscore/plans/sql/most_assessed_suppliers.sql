WITH enriched AS (
  SELECT a.id, s.name AS supplier_name
  FROM esg_assessments a
  JOIN suppliers s ON s.id = a.supplier_id
  JOIN gri_indicators g ON g.id = a.indicator_id
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, max(id) DESC) AS INTEGER) AS rank,
       supplier_name, CAST(count(*) AS BIGINT) AS assessment_count
FROM enriched GROUP BY supplier_name
ORDER BY count(*) DESC, max(id) DESC LIMIT 5

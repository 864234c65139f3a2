WITH names AS (
  SELECT name, count(*) AS registrations, min(id) AS min_id, max(id) AS max_id
  FROM suppliers GROUP BY name HAVING count(*) >= 2
)
SELECT n.name, CAST(n.registrations AS BIGINT) AS registrations, n.min_id, n.max_id,
       CAST((SELECT count(*) FROM esg_assessments a JOIN suppliers s ON s.id = a.supplier_id WHERE s.name = n.name) AS BIGINT) AS assessment_count
FROM names n

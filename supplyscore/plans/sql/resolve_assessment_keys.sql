WITH names AS (SELECT name, max(id) AS supplier_id FROM suppliers GROUP BY name),
keyed AS (
  SELECT f.*, n.supplier_id, g.id AS indicator_id
  FROM assessment_feed f
  LEFT JOIN names n ON n.name = f.supplier_name
  LEFT JOIN gri_indicators g ON g.code = f.gri_indicator_code
)
SELECT feed_file, line_no, supplier_id, indicator_id FROM keyed
WHERE supplier_id IS NOT NULL AND indicator_id IS NOT NULL

WITH t AS (
  SELECT supplier_name, location, sector, min({'f': feed_file, 'l': line_no}) AS first, count(*) AS rows
  FROM assessment_feed GROUP BY supplier_name, location, sector
)
SELECT CAST(row_number() OVER (ORDER BY first.f COLLATE "binary", first.l) AS BIGINT) AS position,
       supplier_name, location, sector, first.f AS first_file, first.l AS first_line, CAST(rows AS BIGINT) AS rows
FROM t

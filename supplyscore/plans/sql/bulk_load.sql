WITH feed AS (SELECT * FROM assessment_feed),
triples AS (
  SELECT supplier_name, location, sector, min({'f': feed_file, 'l': line_no}) AS first
  FROM feed WHERE supplier_name IS NOT NULL GROUP BY supplier_name, location, sector
),
topics AS (
  SELECT * FROM (VALUES ('GRI 201'), ('GRI 205'), ('GRI 206'), ('GRI 301'), ('GRI 302'), ('GRI 303'), ('GRI 305'),
                        ('GRI 306'), ('GRI 401'), ('GRI 403'), ('GRI 404'), ('GRI 405'), ('GRI 413')) t(code)
),
new_topics AS (SELECT code FROM topics WHERE code NOT IN (SELECT code FROM gri_indicators)),
codes AS (SELECT code FROM gri_indicators UNION ALL SELECT code FROM new_topics),
decided AS (
  SELECT CASE WHEN supplier_name IS NULL THEN 'missing supplier name'
              WHEN gri_indicator_code IS NULL OR gri_indicator_code NOT IN (SELECT code FROM codes) THEN 'unknown indicator'
              WHEN NOT (regexp_replace(regexp_replace(score, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') IS NULL OR regexp_replace(regexp_replace(score, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN') OR regexp_full_match(regexp_replace(regexp_replace(score, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad score'
         END AS reason
  FROM feed
)
SELECT CAST((SELECT count(*) FROM feed) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM triples) AS BIGINT) AS suppliers_created,
       CAST((SELECT count(*) FROM new_topics) AS BIGINT) AS indicators_inserted,
       CAST((SELECT count(*) FROM decided WHERE reason IS NULL) AS BIGINT) AS assessments_loaded,
       CAST((SELECT count(*) FROM decided WHERE reason IS NOT NULL) AS BIGINT) AS rows_rejected

WITH feed AS (SELECT * FROM assessment_feed),
codes AS (
  SELECT code FROM gri_indicators
  UNION SELECT * FROM (VALUES ('GRI 201'), ('GRI 205'), ('GRI 206'), ('GRI 301'), ('GRI 302'), ('GRI 303'), ('GRI 305'),
                              ('GRI 306'), ('GRI 401'), ('GRI 403'), ('GRI 404'), ('GRI 405'), ('GRI 413')) t(code)
),
triples AS (
  SELECT feed_file, count(*) AS n FROM (SELECT DISTINCT feed_file, supplier_name, location, sector FROM feed WHERE supplier_name IS NOT NULL) GROUP BY feed_file
),
decided AS (
  SELECT feed_file,
         CASE WHEN supplier_name IS NULL THEN 'missing supplier name'
              WHEN gri_indicator_code IS NULL OR gri_indicator_code NOT IN (SELECT code FROM codes) THEN 'unknown indicator'
              WHEN NOT (regexp_replace(regexp_replace(score, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') IS NULL OR regexp_replace(regexp_replace(score, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN') OR regexp_full_match(regexp_replace(regexp_replace(score, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'bad score'
         END AS reason
  FROM feed
)
SELECT d.feed_file, CAST(count(*) AS BIGINT) AS rows_read, CAST(coalesce(any_value(t.n), 0) AS BIGINT) AS suppliers_created,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS assessments_loaded,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rows_rejected
FROM decided d LEFT JOIN triples t ON t.feed_file = d.feed_file
GROUP BY d.feed_file

WITH names AS (SELECT name, max(id) AS supplier_id FROM suppliers GROUP BY name),
keyed AS (
  SELECT f.*, n.supplier_id, g.id AS indicator_id
  FROM assessment_feed f
  LEFT JOIN names n ON n.name = f.supplier_name
  LEFT JOIN gri_indicators g ON g.code = f.gri_indicator_code
), d AS (
  SELECT *, CASE WHEN regexp_replace(regexp_replace(score, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') IS NULL OR regexp_replace(regexp_replace(score, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN') THEN NULL
                 WHEN regexp_full_match(regexp_replace(regexp_replace(score, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(regexp_replace(score, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS DOUBLE) END AS score_value,
         regexp_replace(regexp_replace(assessor, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS assessor_clean, regexp_replace(regexp_replace(evidence_notes, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS notes_clean
  FROM keyed
), r AS (
  SELECT *, CASE WHEN supplier_id IS NULL THEN 'unknown supplier'
                 WHEN indicator_id IS NULL THEN 'unknown indicator'
                 WHEN score_value IS NULL OR score_value <> floor(score_value) OR score_value < 0 OR score_value > 100 THEN 'bad score'
                 WHEN assessor_clean IS NULL OR assessor_clean = '' THEN 'blank assessor'
                 WHEN NOT coalesce(regexp_full_match(assessed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(assessed_date AS DATE) IS NOT NULL, false) THEN 'bad date'
            END AS reason
  FROM d
)
SELECT feed_file, line_no, supplier_id, indicator_id, score_value AS score, assessor_clean AS assessor,
       notes_clean AS evidence_notes, assessed_date, reason IS NULL AS accepted, reason
FROM r

WITH c AS (
  SELECT id,
         CASE WHEN score IS NULL OR score <> floor(score) OR score < 0 OR score > 100 THEN 'bad score' END AS r1,
         CASE WHEN regexp_replace(regexp_replace(assessor, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') IS NULL OR regexp_replace(regexp_replace(assessor, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') = '' THEN 'blank assessor' END AS r2,
         CASE WHEN coalesce(regexp_full_match(assessed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(assessed_date AS DATE) IS NOT NULL, false) THEN NULL ELSE 'bad date' END AS r3
  FROM esg_assessments
), r AS (SELECT id, nullif(concat_ws('; ', r1, r2, r3), '') AS reasons FROM c)
SELECT id, reasons IS NULL AS valid, reasons FROM r

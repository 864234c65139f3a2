WITH t AS (SELECT DISTINCT supplier_name, location, sector FROM assessment_feed),
c AS (SELECT *, regexp_replace(regexp_replace(supplier_name, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS clean_name FROM t)
SELECT supplier_name, location, sector, clean_name,
       NOT (clean_name IS NULL OR clean_name = '') AS accepted,
       CASE WHEN clean_name IS NULL OR clean_name = '' THEN 'blank name' END AS reason
FROM c

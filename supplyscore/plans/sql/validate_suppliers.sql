WITH c AS (
  SELECT id, regexp_replace(regexp_replace(name, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS clean_name FROM suppliers
), r AS (
  SELECT id, clean_name, CASE WHEN clean_name IS NULL OR clean_name = '' THEN 'blank name' END AS reasons FROM c
)
SELECT id, clean_name, reasons IS NULL AS valid, reasons FROM r

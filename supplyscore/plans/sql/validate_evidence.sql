WITH c AS (
  SELECT id,
         CASE WHEN contains(filename, '.') THEN lower(regexp_extract(filename, '\.([^.]*)$', 1)) END AS extension,
         CAST(octet_length(file_data) AS BIGINT) AS byte_length,
         file_data IS NULL AS missing
  FROM evidence_files
), r AS (
  SELECT id, extension, byte_length,
         nullif(concat_ws('; ',
           CASE WHEN missing THEN 'missing file' END,
           CASE WHEN coalesce(extension IN ('pdf', 'png', 'jpg', 'jpeg', 'docx'), false) THEN NULL ELSE 'bad extension' END,
           CASE WHEN byte_length > 10485760 THEN 'too large' END), '') AS reasons
  FROM c
)
SELECT id, extension, byte_length, reasons IS NULL AS valid, reasons FROM r

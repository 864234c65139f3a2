WITH c AS (
  SELECT e.id,
         CASE WHEN contains(e.filename, '.') THEN lower(regexp_extract(e.filename, '\.([^.]*)$', 1)) END AS extension,
         CAST(octet_length(e.file_data) AS BIGINT) AS byte_length,
         e.file_data IS NULL AS missing,
         e.assessment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM esg_assessments a WHERE a.id = e.assessment_id) AS orphan
  FROM evidence_files e
), r AS (
  SELECT id, extension, byte_length,
         CASE WHEN missing THEN 'missing file'
              WHEN NOT coalesce(extension IN ('pdf', 'png', 'jpg', 'jpeg', 'docx'), false) THEN 'bad extension'
              WHEN byte_length > 10485760 THEN 'too large'
              WHEN orphan THEN 'unknown assessment' END AS reason
  FROM c
)
SELECT id, extension, byte_length, reason IS NULL AS accepted, reason FROM r

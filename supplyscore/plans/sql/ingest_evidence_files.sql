WITH entries AS (
  SELECT m.id, split_part(m.file_path, '/', -1) AS filename, m.assessment_id, f.content
  FROM evidence_manifest m LEFT JOIN delivered_files f ON f.path = m.file_path
), decided AS (
  SELECT *, CASE
    WHEN content IS NULL THEN 'missing file'
    WHEN NOT contains(filename, '.')
      OR lower(split_part(filename, '.', -1)) NOT IN ('pdf', 'png', 'jpg', 'jpeg', 'docx') THEN 'bad extension'
    WHEN octet_length(content) > 10485760 THEN 'too large'
    WHEN assessment_id IS NOT NULL AND assessment_id NOT IN (SELECT id FROM esg_assessments) THEN 'unknown assessment'
  END AS reason FROM entries
)
SELECT id, filename, octet_length(content) AS byte_length, sha256(content) AS sha256, reason IS NULL AS accepted, reason
FROM decided

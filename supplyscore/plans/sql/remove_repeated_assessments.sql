WITH kept AS (
  SELECT id, min(id) OVER (PARTITION BY supplier_id, indicator_id, score, evidence_notes, assessed_date, assessor) AS kept_id
  FROM esg_assessments
)
SELECT id, kept_id, (SELECT count(*) FROM evidence_files e WHERE e.assessment_id = kept.id) AS evidence_moved
FROM kept WHERE id > kept_id

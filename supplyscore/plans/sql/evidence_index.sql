SELECT CAST(row_number() OVER (ORDER BY e.uploaded_at DESC, e.id DESC) AS BIGINT) AS position,
       e.id, e.assessment_id, e.filename, e.uploaded_at, s.name AS supplier_name
FROM evidence_files e
LEFT JOIN esg_assessments a ON a.id = e.assessment_id
LEFT JOIN suppliers s ON s.id = a.supplier_id

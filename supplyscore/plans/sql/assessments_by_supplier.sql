SELECT a.supplier_id,
       CAST(row_number() OVER (PARTITION BY a.supplier_id ORDER BY g.category COLLATE "binary", g.code COLLATE "binary", a.id) AS BIGINT) AS position,
       a.id, g.code AS indicator_code, g.name AS indicator_name, g.category, a.score, a.evidence_notes, a.assessed_date, a.assessor
FROM esg_assessments a JOIN gri_indicators g ON g.id = a.indicator_id

SELECT feed_file, line_no, supplier_name, location, sector, gri_indicator_code, gri_indicator_name,
       gri_category, score, evidence_notes, assessed_date, assessor
FROM assessment_feed

SELECT a.id,
       coalesce(s.name, 'None') || ' (' || coalesce(s.location, 'None') || ')' AS supplier_label,
       coalesce(g.code, 'None') || ' — ' || coalesce(g.name, 'None') || ' [' || coalesce(g.category, 'None') || ']' AS indicator_label,
       '[ID ' || CAST(a.id AS VARCHAR) || '] ' || coalesce(s.name, 'None') || ' — ' || coalesce(g.code, 'None') || ' (' || coalesce(a.assessed_date, 'None') || ')' AS assessment_label
FROM esg_assessments a
JOIN suppliers s ON s.id = a.supplier_id
JOIN gri_indicators g ON g.id = a.indicator_id

SELECT id, name, location, sector, created_at FROM suppliers
WHERE id IN (SELECT supplier_id FROM esg_assessments)

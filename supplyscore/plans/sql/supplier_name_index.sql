SELECT name, max(id) AS supplier_id, CAST(count(*) AS BIGINT) AS registrations FROM suppliers GROUP BY name

SELECT CAST(row_number() OVER (ORDER BY name COLLATE "binary", id) AS BIGINT) AS position, id, name, location, sector, created_at
FROM suppliers

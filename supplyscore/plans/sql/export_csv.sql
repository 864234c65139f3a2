SELECT CAST(id AS VARCHAR) AS id, name, location, sector,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_at
FROM suppliers

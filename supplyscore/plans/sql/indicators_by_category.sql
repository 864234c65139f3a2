SELECT CAST(row_number() OVER (ORDER BY code COLLATE "binary", id) AS BIGINT) AS position, id, code, name, category, description
FROM gri_indicators WHERE category = 'Environmental'

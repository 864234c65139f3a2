SELECT feed_file, line_no,
       CAST(coalesce((SELECT max(id) FROM esg_assessments), 0) + row_number() OVER (ORDER BY feed_file COLLATE "binary", line_no) AS BIGINT) AS new_id
FROM assessment_feed

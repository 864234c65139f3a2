WITH cand AS (
  SELECT gri_indicator_code AS code,
         arg_min({'n': gri_indicator_name, 'c': gri_category}, {'f': feed_file, 'l': line_no, 'n': gri_indicator_name, 'c': gri_category}) AS first
  FROM assessment_feed
  WHERE gri_indicator_code IS NOT NULL AND gri_indicator_name IS NOT NULL AND gri_category IS NOT NULL
  GROUP BY gri_indicator_code
)
SELECT code, name, category, false AS is_new FROM gri_indicators
UNION ALL
SELECT code, first.n, first.c, true FROM cand WHERE code NOT IN (SELECT code FROM gri_indicators)

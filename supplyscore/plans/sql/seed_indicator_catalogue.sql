WITH seeds AS (
  SELECT * FROM (VALUES
    ('GRI 301-1', 'Environmental'), ('GRI 302-1', 'Environmental'), ('GRI 303-1', 'Environmental'), ('GRI 305-1', 'Environmental'),
    ('GRI 306-3', 'Environmental'), ('GRI 307-1', 'Environmental'), ('GRI 308-1', 'Environmental'),
    ('GRI 401-1', 'Social'), ('GRI 403-1', 'Social'), ('GRI 405-1', 'Social'), ('GRI 408-1', 'Social'), ('GRI 413-1', 'Social'), ('GRI 414-1', 'Social'),
    ('GRI 201-1', 'Governance'), ('GRI 205-1', 'Governance'), ('GRI 206-1', 'Governance'), ('GRI 207-1', 'Governance'),
    ('GRI 201', 'Economic'), ('GRI 205', 'Governance'), ('GRI 206', 'Governance'),
    ('GRI 301', 'Environmental'), ('GRI 302', 'Environmental'), ('GRI 303', 'Environmental'), ('GRI 305', 'Environmental'), ('GRI 306', 'Environmental'),
    ('GRI 401', 'Social'), ('GRI 403', 'Social'), ('GRI 404', 'Social'), ('GRI 405', 'Social'), ('GRI 413', 'Social')
  ) t(code, category)
)
SELECT code, name, category FROM gri_indicators
UNION ALL
SELECT code, NULL, category FROM seeds WHERE code NOT IN (SELECT code FROM gri_indicators)

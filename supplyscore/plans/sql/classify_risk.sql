SELECT id, score, CASE WHEN score IS NULL THEN NULL WHEN score < 30 THEN 'Critical' WHEN score < 50 THEN 'High' WHEN score < 70 THEN 'Medium' WHEN score < 85 THEN 'Good' ELSE 'Excellent' END AS risk_level FROM esg_assessments
